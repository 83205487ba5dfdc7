"""Dense row numbers over a whole table, without gathering it in one task.

Spark range-partitions and sorts the rows; each row's place inside its partition comes from
``monotonically_increasing_id``. The placed rows are written once to the shared folder, so their
places stay fixed, and each partition's offset is the number of rows in the partitions before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regweave.session import stored

_ROW_BITS = 33  # monotonically_increasing_id keeps the row's place in its low 33 bits


def number_rows(df: DataFrame, order: Sequence[Column | str], name: str = "row_number", copies: Column | None = None,
                partitions: int | None = None) -> DataFrame:
    """Add column ``name``: dense numbers from 0 in ascending ``order``.

    Rows that are equal in every column of ``order`` get neighbouring numbers in no fixed order;
    add a unique column to fix it. An empty table stays empty. ``df`` must not already have a
    column called ``name`` or ``_place``. With ``copies``, each row is repeated that often, and every copy gets a
    number. ``partitions`` is the number of ranges, by default the session's number of shuffle partitions.
    """
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    rows = ranged.sortWithinPartitions(*order)
    if copies is not None:
        rows = rows.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), copies))).drop("_copy")
    placed = stored(rows.withColumn("_place", F.monotonically_increasing_id()), "numbered")
    part = F.shiftright("_place", _ROW_BITS)
    sizes = placed.groupBy(part.alias("_part")).agg(F.count("*").alias("_rows"))
    # One row for each range partition, so both the window and the broadcast stay small.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    return (placed.withColumn("_part", part).join(F.broadcast(offsets), "_part")
            .withColumn(name, F.col("_before") + F.col("_place").bitwiseAND((1 << _ROW_BITS) - 1))
            .drop("_part", "_place", "_before"))
