"""seamline: product-catalog analytics on Spark.

Stored crawl pages become product and colour-variant rows, which are cleaned
into typed catalog snapshots and appended to a partitioned catalog table.
Market questions (price level, assortment, raw materials) are answered on top
of those snapshots. Every job is a DataFrame plan; Python runs on executors
only for the HTML pass.
"""

__version__ = "0.1.0"
