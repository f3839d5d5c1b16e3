"""shoplens: e-commerce analytics on Spark DataFrames.

The package turns an online shop's raw tables (customers, catalogue, an order
change feed with lines, stock, stock movements, reviews, price history and a
query-job usage log) into ten parameterised business reports and the table
jobs around them: loading, validation, layout, materialisation, streaming
refresh and reconciliation.

Modules:

* ``functions`` - column expressions shared by every job (calendar
  differences, exact half-up rounding, line values, status matching, words).
* ``sources`` - reading, writing and laying out tables.
* ``operators`` - reusable DataFrame operators (current order versions,
  skew-safe global ranks, basket pairs, interval joins, sketches, checks).
* ``plans`` - the reports and their intermediate stages, plus jobs that take
  ``(spark, data_dir)`` and run one query over a folder of Parquet tables.
* ``streaming`` - Structured Streaming jobs over the order feed.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
