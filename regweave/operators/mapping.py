"""Value harmonisation: crosswalk recode-and-rename, lookups and literal recodes.

Three meanings of "unmapped" exist in the sources and each has its own operator:
``recode_crosswalk`` lets unmatched values pass through, ``lookup_replace`` turns them into null,
and a caller wanting a default wraps the latter in ``coalesce``.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regweave.session import stored

# Rules per column compiled into a literal map; more are applied through a join.
MAX_LITERAL_RULES = 10_000


@dataclass
class CrosswalkRules:
    """One source's crosswalk: column renames and per-column value replacements."""

    source_name: str
    renames: dict[str, str] = field(default_factory=dict)
    values: dict[str, dict[str, str | None]] = field(default_factory=dict)
    rules: DataFrame | None = None  # the source's rule rows, for the join path


def crosswalk_rules(crosswalk: DataFrame, source_name: str) -> CrosswalkRules:
    """Read one source's rules. The highest ``line_no`` wins among rules for the same
    (column, value); a column's destination name is that of its highest-numbered rule.

    Rules with a null source value only rename. Replacements never chain.
    """
    rows = crosswalk.filter(F.col("source_name") == source_name)
    names = (rows.groupBy("source_var_name")
             .agg(F.max_by("destination_var_name", "line_no").alias("dest"),
                  F.count(F.col("source_var_value")).alias("n_values"))
             .collect())
    out = CrosswalkRules(source_name, rules=rows)
    big = False
    for r in names:
        out.renames[r["source_var_name"]] = r["dest"]
        big = big or r["n_values"] > MAX_LITERAL_RULES
    if not big:
        value_rows = (rows.filter(F.col("source_var_value").isNotNull())
                      .groupBy("source_var_name", "source_var_value")
                      .agg(F.max_by("destination_var_value", "line_no").alias("dest"))
                      .collect())
        for r in value_rows:
            out.values.setdefault(r["source_var_name"], {})[r["source_var_value"]] = r["dest"]
    else:
        out.values = {}
    return out


def _sql_string(value: str | None) -> str:
    if value is None:
        return "CAST(NULL AS STRING)"
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _literal_recode(col: Column, mapping: Mapping[str, str | None]) -> Column:
    """Replace values found in ``mapping``; the map is one SQL literal expression."""
    table = F.expr("map(" + ", ".join(f"{_sql_string(k)}, {_sql_string(v)}" for k, v in mapping.items()) + ")")
    return F.when(col.isin(list(mapping.keys())), F.try_element_at(table, col)).otherwise(col)


def recode_crosswalk(df: DataFrame, rules: CrosswalkRules) -> DataFrame:
    """Recode values and rename columns through one source's crosswalk, in one projection.

    A value exactly equal to a rule's source value becomes the rule's destination value;
    unmatched values and nulls pass through. Columns keep their place; rules for columns the
    table lacks are ignored. Row count never changes.
    """
    if rules.values or not rules.renames:
        cols = []
        for c in df.columns:
            col = F.col(f"`{c}`")
            if c in rules.values:
                col = _literal_recode(col, rules.values[c])
            cols.append(col.alias(rules.renames.get(c, c)))
        return df.select(*cols)
    return _join_recode(df, rules)


def _join_recode(df: DataFrame, rules: CrosswalkRules) -> DataFrame:
    """Join path for rule sets too large to inline: one left join per recoded column."""
    reduced = (rules.rules.filter(F.col("source_var_value").isNotNull())
               .groupBy("source_var_name", "source_var_value")
               .agg(F.max_by("destination_var_value", "line_no").alias("_cw_dest")))
    out = df
    recoded = {}
    for i, c in enumerate(df.columns):
        if c not in rules.renames:
            continue
        side = reduced.filter(F.col("source_var_name") == c).select(
            F.col("source_var_value").alias(f"_cw_key{i}"), F.col("_cw_dest").alias(f"_cw_val{i}"))
        out = out.join(side, out[f"`{c}`"] == side[f"_cw_key{i}"], "left")
        recoded[c] = F.when(F.col(f"_cw_key{i}").isNotNull(), F.col(f"_cw_val{i}")).otherwise(F.col(f"`{c}`"))
    return out.select(*[recoded.get(c, F.col(f"`{c}`")).alias(rules.renames.get(c, c)) for c in df.columns])


def reduce_lookup(lookup: DataFrame, key: str, value: str, order: str | None = None) -> DataFrame:
    """One row per key: the value of the highest ``order`` (or any one value when unordered)."""
    agg = F.max_by(value, order) if order else F.max(value)
    return lookup.filter(F.col(key).isNotNull()).groupBy(key).agg(agg.alias(value))


def lookup_replace(df: DataFrame, col: str, lookup: DataFrame, key: str, value: str,
                   order: str | None = None, out_col: str | None = None) -> DataFrame:
    """Replace ``col`` through a lookup keyed on it; keys the lookup lacks (and null) give null.

    The lookup is first reduced to one value per key (highest ``order`` wins), so repeated
    lookup keys never add rows. Spark broadcasts it if its measured size allows.
    """
    reduced = reduce_lookup(lookup, key, value, order).select(
        F.col(key).alias("_lk_key"), F.col(value).alias("_lk_value"))
    joined = df.join(reduced, df[f"`{col}`"] == reduced["_lk_key"], "left")
    return _put(joined, df.columns, out_col or col, F.col("_lk_value"))


def _put(frame: DataFrame, columns: list[str], name: str, value: Column) -> DataFrame:
    """Select ``columns`` with ``name`` replaced by ``value`` in place, or appended when new."""
    cols = [value.alias(c) if c == name else F.col(f"`{c}`") for c in columns]
    if name not in columns:
        cols.append(value.alias(name))
    return frame.select(*cols)


def recode_values(df: DataFrame, rules: Mapping[str, Mapping[str, str]]) -> DataFrame:
    """Replace listed whole values in place, per column and case-sensitively; others pass through."""
    cols = []
    for c in df.columns:
        col = F.col(f"`{c}`")
        mapping = rules.get(c)
        if mapping:
            expr = None
            for k, v in mapping.items():
                expr = F.when(col == F.lit(k), F.lit(v)) if expr is None else expr.when(col == F.lit(k), F.lit(v))
            col = expr.otherwise(col)
        cols.append(col.alias(c))
    return df.select(*cols)


def forward_fill(df: DataFrame, col: str, order_by: str, out_col: str | None = None,
                 n_ranges: int | None = None) -> DataFrame:
    """Carry the last non-null ``col`` down in ``order_by`` order (a sparse outline column).

    Spark cuts the rows into ranges of about equal row count, however the ordering values are
    spread (``n_ranges``: the session's number of shuffle partitions unless given). Each range
    fills itself, and the last value of the ranges before it fills what is still empty at its start.
    """
    out_col = out_col or col
    cut = [n_ranges, order_by] if n_ranges else [order_by]
    placed = stored(df.repartitionByRange(*cut).withColumn("_ff_range", F.spark_partition_id()), "fill-ranges")
    inside = Window.partitionBy("_ff_range").orderBy(order_by).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # One row for each range, so the window over them and the join with them stay small.
    lasts = placed.groupBy("_ff_range").agg(
        F.max_by(col, F.when(F.col(col).isNotNull(), F.struct(order_by))).alias("_ff_last"))
    before = Window.orderBy("_ff_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = lasts.select("_ff_range", F.last("_ff_last", ignorenulls=True).over(before).alias("_ff_carry"))
    filled = placed.withColumn("_ff_local", F.last(col, ignorenulls=True).over(inside)).join(F.broadcast(carried), "_ff_range")
    return _put(filled, df.columns, out_col, F.coalesce("_ff_local", "_ff_carry"))


def recode_crosswalk_by(df: DataFrame, selector: str, rules_by_value: Mapping[str, CrosswalkRules]) -> DataFrame:
    """Recode each row through the rules of its own source, chosen by the ``selector`` column.

    All rule sets must rename a column to the same destination; the table is read in one
    projection. Rows whose selector has no rules pass through unchanged.
    """
    renames: dict[str, str] = {}
    for rules in rules_by_value.values():
        for src, dest in rules.renames.items():
            if renames.setdefault(src, dest) != dest:
                raise ValueError(f"column {src!r} is renamed to both {renames[src]!r} and {dest!r}")
    if any(r.renames and not r.values for r in rules_by_value.values()):
        return _join_recode_by(df, selector, rules_by_value, renames)
    cols = []
    for c in df.columns:
        col = F.col(f"`{c}`")
        expr = None
        for value, rules in rules_by_value.items():
            if c in rules.values:
                branch = _literal_recode(col, rules.values[c])
                expr = (F.when(F.col(selector) == F.lit(value), branch) if expr is None
                        else expr.when(F.col(selector) == F.lit(value), branch))
        cols.append((expr.otherwise(col) if expr is not None else col).alias(renames.get(c, c)))
    return df.select(*cols)


def _join_recode_by(df: DataFrame, selector: str, rules_by_value: Mapping[str, CrosswalkRules],
                    renames: Mapping[str, str]) -> DataFrame:
    """Join path of ``recode_crosswalk_by``: one left join per column, on the row's source and value."""
    reduced = reduce(DataFrame.unionByName, [
        rules.rules.filter(F.col("source_var_value").isNotNull()).groupBy("source_var_name", "source_var_value")
        .agg(F.max_by("destination_var_value", "line_no").alias("dest")).withColumn("chosen_by", F.lit(value))
        for value, rules in rules_by_value.items()])
    out, cols = df, []
    for i, c in enumerate(df.columns):
        col = F.col(f"`{c}`")
        if c in renames:
            side = reduced.filter(F.col("source_var_name") == c).select(
                F.col("chosen_by").alias(f"_cw_by{i}"), F.col("source_var_value").alias(f"_cw_key{i}"),
                F.col("dest").alias(f"_cw_val{i}"))
            out = out.join(side, (F.col(f"`{selector}`") == F.col(f"_cw_by{i}")) & (col == F.col(f"_cw_key{i}")), "left")
            col = F.when(F.col(f"_cw_key{i}").isNotNull(), F.col(f"_cw_val{i}")).otherwise(col)
        cols.append(col.alias(renames.get(c, c)))
    return out.select(*cols)
