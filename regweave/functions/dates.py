"""Date parsing, intervals in years and version stamps."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from regweave.functions._col import as_col
from regweave.functions.numbers import round_half_even
from regweave.functions.text import strip

# Date layouts found in the exports: ISO date, US date, ISO date and time.
DATE_FORMATS = ("yyyy-MM-dd", "MM/dd/yyyy", "yyyy-MM-dd HH:mm:ss")

# Microseconds in a Gregorian year of 365.2425 days.
MICROS_PER_YEAR = 31_556_952_000_000


def parse_timestamp(c: Column | str, formats: tuple[str, ...] = DATE_FORMATS) -> Column:
    """Trimmed text to a timestamp in the first layout that reads it strictly; junk gives null.

    Texts are taken as UTC whatever the session's time zone, and have as many digits as their layout.
    """
    text = strip(as_col(c).cast("string"))
    return F.coalesce(*[F.when(text.rlike(r"\A" + re.sub("[A-Za-z]", "[0-9]", f) + r"\z"),
                               F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(f + "X"))) for f in formats])


def years_between(later: Column | str, earlier: Column | str, digits: int = 1) -> Column:
    """Years from ``earlier`` to ``later`` at 365.2425 days a year, rounded half-even.

    A rounded result below zero (a clearly reversed interval) becomes null; a gap reversed by
    less than half a rounding step gives 0.0.
    """
    micros = F.unix_micros(as_col(later)) - F.unix_micros(as_col(earlier))
    years = round_half_even(micros.cast("double") / F.lit(float(MICROS_PER_YEAR)), digits)
    return F.when(years >= 0, years)


def age_after(age_years: Column | str, years: Column | str, digits: int = 1) -> Column:
    """Rounded age plus an interval in years, rounded again; null if either is null."""
    return round_half_even(round_half_even(age_years, digits) + as_col(years), digits)


def stamp_version(prefix: str, run_date: dt.date) -> Column:
    """A data version made of ``prefix`` and the run date as yyyyMMdd; never read from a clock."""
    return F.lit(f"{prefix}{run_date:%Y%m%d}")
