"""Packhouse production KPIs on Spark.

The package computes the figures a fruit packhouse watches during a shift and
over its history: weighted bins tipped against checkpoint targets, weekly
inspection outcomes and rejection rates, logged running hours and line
pack-out.  Every report is a lazy DataFrame plan; nothing is collected.

Layout:

* ``sources``   - declared table schemas, table scans, JDBC import, warehouse
  loads and the keyed KPI feed sink.
* ``functions`` - column expressions: the shift calendar, measures, labels and
  JSON payload builders.
* ``operators`` - reusable DataFrame transforms: joins, aggregates, top-one
  per key, zero-fill, unpivot, connected components.
* ``plans``     - the reports themselves, composed from the operators.
* ``streaming`` - Structured Streaming jobs that keep reports current.
* ``jobs``      - ready-to-run entry points taking ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
