"""rowforge: analytical queries, cleaning, masking and data-quality jobs as Spark DataFrame code.

The package is organised by what a data team reaches for:

* ``rowforge.functions``  -- ``Column -> Column`` expressions (text cleaning, masking, date parsing, ratios)
* ``rowforge.operators``  -- ``DataFrame -> DataFrame`` building blocks (dedup, ranking, joins, sequences,
  hierarchy walks, data-quality profiles, exact global ordering)
* ``rowforge.sources``    -- readers and writers (Parquet tables, delimited landing files, JDBC, CSV reports)
* ``rowforge.plans``      -- ready-made jobs over named tables, each taking ``(spark, tables_dir)``
* ``rowforge.streaming``  -- Structured Streaming jobs (feed deduplication, daily rollups, file ingestion)

Everything is expressed with Spark's public DataFrame/SQL API so Catalyst can prune, push down and plan
the work; nothing collects table data to the driver.
"""

__version__ = "0.1.0"
