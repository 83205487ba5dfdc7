"""The data dictionary: target columns, their order, types, nullability and codebooks.

The dictionary is a small metadata table (one row per target column). It is read once on the
driver and turned into a schema and rules; it never grows with the data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Dictionary data types and the Spark types they are stored as.
SPARK_TYPES = {
    "String": T.StringType(),
    "Code": T.StringType(),
    "Float": T.DoubleType(),
    "Integer": T.LongType(),
    "Datetime": T.TimestampType(),
}

# The dictionary is metadata; more rows than this means the wrong table was passed.
MAX_DICTIONARY_ROWS = 10_000


@dataclass(frozen=True)
class Field:
    name: str
    data_type: str
    nullable: bool
    allowed: tuple[str, ...] | None

    @property
    def spark_type(self) -> T.DataType:
        return SPARK_TYPES.get(self.data_type, T.StringType())


@dataclass(frozen=True)
class TableSpec:
    """Columns of one dictionary table, in declared order."""

    table: str
    fields: tuple[Field, ...]

    @property
    def names(self) -> list[str]:
        return [f.name for f in self.fields]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(f.name, f.spark_type, True) for f in self.fields])

    def field(self, name: str) -> Field:
        for f in self.fields:
            if f.name == name:
                return f
        raise KeyError(name)

    @property
    def codebook(self) -> dict[str, tuple[str, ...]]:
        return {f.name: f.allowed for f in self.fields if f.allowed is not None}

    @property
    def not_nullable(self) -> list[str]:
        return [f.name for f in self.fields if not f.nullable]


def table_spec(dictionary: DataFrame, table: str) -> TableSpec:
    """Read one table's columns from the dictionary, ordered by ``ordinal``; copies are dropped."""
    rows = (dictionary.filter(F.col("table_name") == table)
            .select("ordinal", "system_variable_name", "data_type", "nullable", "allowed_values")
            .dropDuplicates(["ordinal"])
            .orderBy("ordinal")
            .limit(MAX_DICTIONARY_ROWS + 1)
            .collect())
    if len(rows) > MAX_DICTIONARY_ROWS:
        raise ValueError(f"dictionary table {table!r} has more than {MAX_DICTIONARY_ROWS} columns")
    fields = tuple(
        Field(r["system_variable_name"], r["data_type"], (r["nullable"] or "").strip() != "No",
              tuple(r["allowed_values"]) if r["allowed_values"] is not None else None)
        for r in rows)
    return TableSpec(table, fields)
