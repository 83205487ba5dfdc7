"""Column shaping: allow-lists, renames, constants, conforming to a dictionary, trimming, unions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regweave.functions.text import strip
from regweave.operators.dictionary import TableSpec


def select_listed(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Keep the columns named in an allow-list, in the table's own order; absent names are ignored."""
    wanted = set(names)
    return df.select(*[F.col(c) for c in df.columns if c in wanted])


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename all at once with exact, case-sensitive names; names the table lacks are ignored.

    One projection is used, so a swap such as a->b, b->a works and no rename chains into another.
    """
    return df.select(*[F.col(f"`{c}`").alias(mapping.get(c, c)) for c in df.columns])


def with_constants(df: DataFrame, values: Mapping[str, object],
                   types: Mapping[str, T.DataType | str] | None = None) -> DataFrame:
    """Add or replace columns with literals (None gives a typed null) or Column expressions."""
    types = types or {}
    cols: dict[str, Column] = {}
    for name, value in values.items():
        col = value if isinstance(value, Column) else F.lit(value)
        dtype = types.get(name, T.StringType() if value is None else None)
        cols[name] = col.cast(dtype) if dtype is not None else col
    return df.withColumns(cols)


def _typed(df: DataFrame, name: str, dtype: T.DataType) -> Column:
    current = df.schema[name].dataType
    col = F.col(f"`{name}`")
    if current == dtype:
        return col
    if isinstance(dtype, T.StringType):
        return col.cast(dtype)
    if isinstance(current, T.StringType):
        col = F.when(~strip(col).isin("NaN", "nan", "-NaN", "-nan"), strip(col))
    return col.try_cast(dtype)


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Project to the dictionary table's columns and order, cast to the declared types.

    Missing columns become typed nulls, extra columns are dropped, and a value that does not
    convert becomes null instead of failing the run. Conforming twice changes nothing.
    """
    present = set(df.columns)
    cols = []
    for f in spec.fields:
        if f.name in present:
            cols.append(_typed(df, f.name, f.spark_type).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.spark_type).alias(f.name))
    return df.select(*cols)


def align(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Project to exactly the dictionary table's columns and order; a missing column is an error."""
    missing = [n for n in spec.names if n not in df.columns]
    if missing:
        raise ValueError(f"columns missing for {spec.table}: {missing}")
    return df.select(*spec.names)


def strip_all(df: DataFrame) -> DataFrame:
    """Trim Unicode white space from both ends of every string column; other types are untouched."""
    return df.select(*[strip(F.col(f"`{f.name}`")).alias(f.name) if isinstance(f.dataType, T.StringType)
                       else F.col(f"`{f.name}`") for f in df.schema.fields])


def union_by_name(frames: Iterable[DataFrame]) -> DataFrame:
    """Union-all by column name; a column a frame lacks is null there. Duplicates stay."""
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def stack(template: T.StructType, frames: Iterable[DataFrame]) -> DataFrame:
    """Conform each frame to a template schema (copy, typed null or drop), then union-all."""
    conformed = []
    for df in frames:
        present = set(df.columns)
        conformed.append(df.select(*[
            (F.col(f"`{f.name}`").cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in template.fields]))
    out = conformed[0]
    for f in conformed[1:]:
        out = out.unionByName(f)
    return out


def exclude_value(df: DataFrame, column: str, value: object) -> DataFrame:
    """Drop rows whose ``column`` equals ``value`` exactly; rows where it is null are kept.

    Plain ``!=`` would also drop the nulls, so the null-safe comparison is negated instead.
    """
    return df.filter(~F.col(f"`{column}`").eqNullSafe(F.lit(value)))


def set_where(df: DataFrame, condition: Column, column: str, value: object) -> DataFrame:
    """Overwrite ``column`` with ``value`` (a literal or Column) where ``condition`` holds."""
    new = value if isinstance(value, Column) else F.lit(value)
    return df.withColumn(column, F.when(condition, new).otherwise(F.col(f"`{column}`")))
