"""Set-based reconciliation of effective-dated product-catalog tables on Spark.

The package turns a nightly, row-at-a-time catalog synchronisation into lazy
DataFrame plans: every job takes DataFrames (and an explicit ``as_of`` run
instant) and returns the next state of its target table, so Catalyst can
push filters into the scans, prune columns and pick join strategies.

Layout:

* ``sources``   - scans of the billing extracts and catalog sinks.
* ``functions`` - column transforms used to clean and recode text.
* ``operators`` - reusable table operations: validity filters, joins,
  aggregates, first-wins unions, surrogate IDs and reconciliation merges.
* ``plans``     - the catalog jobs built from the operators (plans, packages,
  charges, links, edges, number inventory, dealers, log retention, weather
  reports) and the whole nightly run.
* ``jobs``      - runnable entry points that read a folder of source tables.
"""

DEFAULT_AS_OF = "2026-06-01 00:00:00"
