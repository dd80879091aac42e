"""Catalog jobs composed from the operators, one module per catalog area."""
