"""Marketplace commission warehouse on Spark.

Landing tables of a marketplace (order headers, order items and the product and
geography dimensions around them) are merged into current orders, each item is
attributed to the partner that sold it, and the curated order table, per-row
commission and the monthly partner report are derived from them, together with
data-quality checks and partner and customer metrics.

Everything is expressed with DataFrame and Spark SQL operations so that Catalyst
prunes columns, pushes filters into the Parquet scan and picks join strategies.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
