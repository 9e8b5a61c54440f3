"""Ready-made jobs over named tables; every job is a function ``(spark, tables_dir, **params) -> DataFrame``."""
