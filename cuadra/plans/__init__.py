"""Jobs: each is a function ``(spark, data_dir, **params) -> DataFrame``."""
