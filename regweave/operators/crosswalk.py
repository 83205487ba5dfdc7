"""Auditing recode rules: which are overruled, where chains of rules end, and which are used."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regweave.session import stored

NAMES = ["source_name", "source_var_name", "destination_var_name"]


def deciding_rules(crosswalk: DataFrame) -> DataFrame:
    """One row for each set of names and value: ``decided_by``, its last line, and that rule's ``next_value``."""
    last = F.max(F.struct("line_no", "destination_var_value")).alias("last")
    return (crosswalk.filter("source_var_value is not null").groupBy(*NAMES, "source_var_value").agg(last)
            .select(*NAMES, "source_var_value", F.col("last.line_no").alias("decided_by"), F.col("last.destination_var_value").alias("next_value")))


def chain_ends(rules: DataFrame) -> DataFrame:
    """Follow the rules from every value to where no further rule applies or the value stays the same.

    Returns the names with ``start`` and ``end``; ``end`` is null if the chain ends in a null value, and ``is_cycle`` tells
    that it never ends. Every round doubles the steps taken (pointer doubling), so a chain of n rules takes
    log2(n) rounds. A chain that still moves after more steps than there are rules is a cycle.
    """
    keys = [*NAMES, "start"]
    steps = stored(rules.select(*NAMES, F.col("source_var_value").alias("start"), F.col("next_value").alias("end"),
                                (~F.col("source_var_value").eqNullSafe(F.col("next_value"))).alias("moved")), "rule-steps")
    limit, taken = steps.count(), 1
    while taken <= limit:
        onward = steps.select(*[F.col(n).alias(f"_{n}") for n in NAMES], F.col("start").alias("_start"), F.col("end").alias("_end"), F.col("moved").alias("_moved"))
        follows = [F.col(n).eqNullSafe(F.col(f"_{n}")) for n in NAMES] + [F.col("end") == F.col("_start")]
        found = F.col("_start").isNotNull()
        steps = stored(steps.join(onward, follows, "left").select(
            *keys, F.when(found, F.col("_end")).otherwise(F.col("end")).alias("end"), (found & F.col("_moved")).alias("moved")), "rule-steps")
        taken *= 2
        if steps.filter("moved").isEmpty():
            break
    return steps.select(*keys, F.when(~F.col("moved"), F.col("end")).alias("end"), F.col("moved").alias("is_cycle"))


def value_uses(sources: Mapping[tuple[str, str | None], DataFrame]) -> DataFrame:
    """Count the rows of every text value: ``source_name``, ``source_var_name``, ``value`` and ``n_rows``.

    ``sources`` has each source's rows by its name and, if they hold only for one column, that column. Each table is read
    once, and only counts of distinct values are moved. Text columns also get a row with a null value.
    """
    def uses(name: str, rows: DataFrame, column: str | None) -> DataFrame:
        columns = [f.name for f in rows.schema if f.dataType.simpleString() == "string" and column in (None, f.name)]
        present = rows.sparkSession.createDataFrame([(name, c, None, 0) for c in columns],
                                                    "source_name string, source_var_name string, value string, n_rows long")
        values = F.explode(F.array(*[F.struct(F.lit(c).alias("source_var_name"), F.col(f"`{c}`").alias("value")) for c in columns]))
        counts = (rows.select(values.alias("of")).filter("of.value is not null").groupBy("of.source_var_name", "of.value")
                  .agg(F.count("*").alias("n_rows")))
        return present.unionByName(counts.select(F.lit(name).alias("source_name"), "source_var_name", "value", "n_rows"))

    return reduce(DataFrame.unionByName, [uses(name, rows, column) for (name, column), rows in sources.items()])


def audit_crosswalk(crosswalk: DataFrame, uses: DataFrame) -> DataFrame:
    """One row for each rule with a value: which line decides, where the value ends up, and how many rows hold it.

    Rules with the same names and value compete, and the highest ``line_no`` decides (``decided_by``). ``final_value`` goes on
    from the rule's own destination; it is null for a cycle (``is_cycle``). ``n_rows`` comes from ``uses`` (see
    :func:`value_uses`) and is null where no such source or text column exists.
    """
    rules = stored(deciding_rules(crosswalk), "rules")
    own = crosswalk.filter("source_var_value is not null").select("line_no", *NAMES, "source_var_value", "destination_var_value")
    same = [F.col(f"r.{n}").eqNullSafe(F.col(f"d.{n}")) for n in NAMES]
    decided = own.alias("r").join(rules.alias("d"), [*same, F.col("r.source_var_value") == F.col("d.source_var_value")]).select("r.*", "decided_by")
    followed = (decided.alias("r").join(chain_ends(rules).alias("d"), [*same, F.col("r.destination_var_value") == F.col("start")], "left")
                .select("r.*", F.when(F.col("start").isNull(), F.col("destination_var_value")).otherwise(F.col("end")).alias("final_value"),
                        F.coalesce("is_cycle", F.lit(False)).alias("is_cycle")))
    columns = uses.filter("value is null").select("source_name", "source_var_name", F.lit(0).cast("long").alias("none"))
    counts = uses.filter("value is not null").withColumnRenamed("value", "source_var_value")
    return (followed.join(columns, ["source_name", "source_var_name"], "left")
            .join(counts, ["source_name", "source_var_name", "source_var_value"], "left")
            .select("line_no", "decided_by", "final_value", "is_cycle", F.coalesce("n_rows", "none").alias("n_rows")))
