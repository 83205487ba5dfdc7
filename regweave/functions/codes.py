"""Code derivation expressions built as CASE chains."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from regweave.functions._col import as_col


def derive_code(c: Column | str, mapping: Mapping[str, str]) -> Column:
    """Map exact values through ``mapping``; anything else, null included, gives null."""
    col = as_col(c)
    out = None
    for key, value in mapping.items():
        out = (F.when(col == F.lit(key), F.lit(value)) if out is None
               else out.when(col == F.lit(key), F.lit(value)))
    return out if out is not None else F.lit(None).cast("string")


def decode(c: Column | str, mapping: Mapping[str, str], null_label: str) -> Column:
    """Like :func:`derive_code`, but a null input gives ``null_label``."""
    col = as_col(c)
    return F.when(col.isNull(), F.lit(null_label)).otherwise(derive_code(col, mapping))


def status_from_presence(c: Column | str, present: str = "Dead", absent: str = "Alive") -> Column:
    """``present`` where the value is recorded (any value), ``absent`` where it is null."""
    return F.when(as_col(c).isNotNull(), F.lit(present)).otherwise(F.lit(absent))


def flag_by_prefix(c: Column | str, prefix: str, yes: str = "Yes", no: str = "No") -> tuple[Column, Column]:
    """A Yes/No flag and a 1/0 count for values that start with a literal prefix.

    ``startswith`` compares literally, unlike ``LIKE`` where ``_`` is a wildcard.
    """
    hit = F.coalesce(as_col(c).startswith(prefix), F.lit(False))
    return (F.when(hit, F.lit(yes)).otherwise(F.lit(no)),
            F.when(hit, F.lit(1)).otherwise(F.lit(0)).cast("long"))
