"""regweave: harmonise differently shaped source tables into one validated registry on Spark.

The package is a set of plain functions over Spark DataFrames and Columns:

* ``regweave.functions`` - scalar Column expressions (trimming, rounding, ages, IDs, dates).
* ``regweave.operators`` - DataFrame operators (conforming, recoding, joins, dense IDs, checks).
* ``regweave.sources`` - readers and writers (Parquet tables, text scans, CSV, dated snapshots).
* ``regweave.plans`` - the source jobs and the registry merge, check, export and run.
* ``regweave.streaming`` - incremental image counts over a growing manifest.
* ``regweave.jobs`` - named jobs of the form ``job(spark, root)`` over a folder of tables.
"""

__version__ = "0.1.0"
