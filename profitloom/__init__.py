"""Commerce profit analytics on Spark.

Turns shop orders, product costs, ad spend and manual adjustments into real
profit for many shops and reporting periods at once.  Every operator is a
DataFrame -> DataFrame function; the ``plans`` package wires them to tables
stored as Parquet under one root folder.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
