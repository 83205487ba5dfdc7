"""A filter of fixed size for document ids, so that tasks can drop rows before they are moved.

It lets through every id that it was made for and a few others; an exact join must follow. It grows
less selective with many ids, never wrong.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 24


def id_cell(column: str) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(BITS)).alias("cell")


def mark_cells(cells: DataFrame, size: int = BITS) -> np.ndarray:
    """Mark the numbers (0 to ``size``) in the column ``cell``; at most ``size`` / 64 numbers reach the driver."""
    rows = (cells.groupBy(F.floor(F.col("cell") / 64).alias("at"))
            .agg(F.bit_or(F.expr("shiftleft(1L, cast(cell % 64 as int))")).alias("bits")).toArrow())
    marked = np.zeros(size // 64, np.int64)
    marked[rows["at"].to_numpy()] = rows["bits"].to_numpy()
    return marked


def is_marked(cells: np.ndarray, marked: np.ndarray) -> np.ndarray:
    return (marked[cells >> 6] >> (cells & 63)) & 1 == 1


def id_filter(ids: DataFrame) -> Broadcast:
    """Mark the ids in the first column of ``ids``."""
    return ids.sparkSession.sparkContext.broadcast(mark_cells(ids.select(id_cell(ids.columns[0]))))


def keep_marked(batch: pa.RecordBatch, marked: np.ndarray) -> pa.RecordBatch:
    """Keep the rows whose last column, an ``id_cell``, is marked."""
    return batch.filter(pa.array(is_marked(batch.column(batch.num_columns - 1).to_numpy(zero_copy_only=False), marked)))
