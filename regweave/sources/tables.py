"""Reading the input tables of a run: one Parquet file (or folder) per table under a root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from ``root`` as it is now; filters and projections are pushed into the scan."""
    return spark.read.parquet(table_path(root, name))


def read_with_folder(spark: SparkSession, path: str, folder_col: str = "data_version") -> DataFrame:
    """Read Parquet data and add the name of the folder that directly holds each row's file.

    The name comes from the scan's hidden ``_metadata.file_path``; URL escapes are decoded, so
    the value is the folder name as written.
    """
    df = spark.read.parquet(path)
    parts = F.split(F.col("_metadata.file_path"), "/")
    folder = F.element_at(parts, -2)
    return df.select(*[F.col(f"`{c}`") for c in df.columns],
                     F.url_decode(F.replace(folder, F.lit("+"), F.lit("%2B"))).alias(folder_col))
