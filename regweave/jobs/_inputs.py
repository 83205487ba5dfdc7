"""Shared input loading for the named jobs: tables by name under a root folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from regweave.operators.dictionary import TableSpec, table_spec
from regweave.plans.common import REGISTRY_TABLE
from regweave.sources.tables import read_table, read_with_folder, table_path

# Run date used by the named jobs when none is given.
DEFAULT_RUN_DATE = dt.date(2026, 3, 5)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def registry_spec(spark: SparkSession, root: str) -> TableSpec:
    return table_spec(table(spark, root, "data_dictionary"), REGISTRY_TABLE)


def core_patients(spark: SparkSession, root: str) -> DataFrame:
    """Core patients with ``data_version`` taken from the folder holding their file."""
    return read_with_folder(spark, table_path(root, "core_patient"))
