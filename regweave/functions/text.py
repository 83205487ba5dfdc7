"""Text cleaning and identifier expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from regweave.functions._col import as_col

# The 29 Unicode white-space characters that Python's str.strip() removes:
# U+0009-U+000D, U+001C-U+001F, U+0020, U+0085, U+00A0, U+1680, U+2000-U+200A,
# U+2028, U+2029, U+202F, U+205F, U+3000.
WHITESPACE = (
    "\t\n\x0b\x0c\r"
    "\x1c\x1d\x1e\x1f"
    " "
    "\x85"
    "\xa0"
    "\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029"
    "\u202f"
    "\u205f"
    "\u3000"
)

# Missing-value tokens that the standard CSV readers of the source systems turn into nulls.
NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "n/a", "nan", "null",
)


def strip(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; null stays null.

    ``F.trim`` removes only spaces, so the full character set is passed to ``btrim``. Most texts begin and end
    with a visible ASCII character, which two comparisons tell much faster; they stay as they are.
    """
    col = as_col(c).cast("string")
    last = F.substring(col, -1, 1)
    visible = (col >= "!") & (col < "\x7f") & (last >= "!") & (last < "\x7f")
    return F.when(visible, col).otherwise(F.btrim(col, F.lit(WHITESPACE)))


def null_tokens(c: Column | str, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """Null a value that equals one of ``tokens`` exactly (case and white space count)."""
    col = as_col(c)
    return F.when(~col.isin(*tokens), col)


def null_sentinel(c: Column | str, sentinel: str = "Null") -> Column:
    """Null a value equal to ``sentinel`` exactly; every other value, other cases included, stays."""
    return F.nullif(as_col(c), F.lit(sentinel))


def prefixed_id(c: Column | str, prefix: str) -> Column:
    """Namespace a key as ``prefix`` + key text; leading zeros stay and null stays null."""
    return F.concat(F.lit(prefix), as_col(c).cast("string"))


def format_id(n: Column | str, prefix: str, width: int = 6) -> Column:
    """``prefix`` + the number zero-padded to at least ``width`` digits, never truncated."""
    num = as_col(n).cast("long")
    return F.when(num.isNotNull(), F.concat(F.lit(prefix), F.format_string(f"%0{width}d", num)))


def format_digits(c: Column | str, prefix: str, width: int = 6) -> Column:
    """``prefix`` + a text of digits without leading zeros, padded to ``width``; other text gives null."""
    col = as_col(c)
    digits = F.regexp_replace(col, "^0+(?=[0-9])", "")
    padded = F.when(F.length(digits) < width, F.lpad(digits, width, "0")).otherwise(digits)
    return F.when(col.rlike(r"\A[0-9]+\z"), F.concat(F.lit(prefix), padded))


def id_number(c: Column | str, prefix: str) -> Column:
    """The integer after ``prefix`` when the value is ``prefix`` followed only by digits, else null."""
    col = as_col(c)
    pattern = "^\\Q" + prefix + "\\E([0-9]+)\\z"
    return F.when(col.rlike(pattern), F.regexp_extract(col, pattern, 1).try_cast("long"))
