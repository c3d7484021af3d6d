"""Text cleaning: strip Unicode white space, map the text 'nan' to null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that Python's str.strip() removes: ASCII controls \t \n \v \f \r, the
# separators \x1c-\x1f, space, NEL, no-break space and the Unicode space separators.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing white space; null stays null, '' stays ''."""
    return F.trim(_col(c), F.lit(WHITESPACE))


def nan_text_to_null(c: str | Column) -> Column:
    """The text 'nan' in any case becomes null."""
    c = _col(c)
    return F.when(F.lower(c) == F.lit("nan"), F.lit(None).cast("string")).otherwise(c)


def clean_text(c: str | Column) -> Column:
    """Strip, then turn 'nan' into null: the cleaning every stored text value gets."""
    return nan_text_to_null(strip_ws(c))


def is_blank(c: str | Column) -> Column:
    """True when null, empty or only white space."""
    c = _col(c)
    return c.isNull() | (strip_ws(c) == F.lit(""))
