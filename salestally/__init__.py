"""Product-sales analytics on Spark.

Daily basket files are parsed strictly, rolled up into units sold per item
and day, and merged into a time-series store of points partitioned by
measurement and day. Reports over the store answer how many units sold in
trailing windows, between instants, per product type and per item, and the
request log of the item API is audited against its quota. Everything is a
DataFrame transformation, run in batch or as a Structured Streaming job.
"""

__version__ = "0.1.0"
