"""Sales-warehouse and reconciliation toolkit on Spark.

Every job is a function ``(spark, data_dir, **params) -> DataFrame`` built from the
DataFrame API, so Catalyst prunes columns, pushes filters to the Parquet scan and
picks the join strategy; the few operators that are sequential by nature (alert
cooldown, keyed stream state) use grouped pandas functions over Arrow batches.
"""

__version__ = "0.1.0"
