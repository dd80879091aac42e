"""Reusable table operations: filters, joins, aggregates, unions, IDs and merges."""
