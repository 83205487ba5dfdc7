"""Scalar Column expressions, all built from Spark's built-in functions (no Python UDFs)."""

from regweave.functions.codes import decode, derive_code, flag_by_prefix, status_from_presence
from regweave.functions.dates import (DATE_FORMATS, age_after, parse_timestamp, stamp_version,
                                      years_between)
from regweave.functions.numbers import days_to_years, parse_decimal, round_half_even
from regweave.functions.text import (NULL_TOKENS, WHITESPACE, format_id, id_number, null_sentinel,
                                     null_tokens, prefixed_id, strip)

__all__ = [
    "DATE_FORMATS", "NULL_TOKENS", "WHITESPACE", "age_after", "days_to_years", "decode",
    "derive_code", "flag_by_prefix", "format_id", "id_number", "null_sentinel", "null_tokens",
    "parse_decimal", "parse_timestamp", "prefixed_id", "round_half_even", "stamp_version",
    "status_from_presence", "strip", "years_between",
]
