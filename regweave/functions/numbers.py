"""Numeric expressions: rounding, unit conversion and strict decimal parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from regweave.functions._col import as_col
from regweave.functions.text import strip

DAYS_PER_YEAR = 365.0

# Optional sign, digits with an optional point and fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def round_half_even(c: Column | str, digits: int = 1) -> Column:
    """Round to ``digits`` decimals, halves to the even neighbour.

    The value is scaled as a double, rounded with ``rint`` (IEEE round-half-even) and scaled back.
    Adding 0.0 turns a negative zero into 0.0. ``F.round`` rounds halves up and ``F.bround``
    rounds the decimal representation, so neither matches the source systems on near-ties.
    """
    scale = float(10 ** digits)
    return F.rint(as_col(c).cast("double") * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def days_to_years(c: Column | str, digits: int = 1) -> Column:
    """Days to years at 365 days a year, rounded half-even; negatives stay, null stays null."""
    return round_half_even(as_col(c).cast("double") / F.lit(DAYS_PER_YEAR), digits)


def parse_decimal(c: Column | str) -> Column:
    """Read trimmed text as a double when it is a plain decimal number, else null."""
    text = strip(as_col(c).cast("string"))
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
