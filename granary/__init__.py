"""granary: recommendation, basket, text, keyed-store and event-log analytics on Spark.

Every job is a function from DataFrames to DataFrames (``granary.operators``) or
a query over a folder of Parquet tables (``granary.plans``).  Column-level
helpers live in ``granary.functions``, file and table IO in ``granary.sources``
and the Structured Streaming jobs in ``granary.streaming``.
"""

__version__ = "0.1.0"
