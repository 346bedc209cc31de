"""Column expressions for cleaning and measuring free text.

Spark's ``\\s`` and ``trim`` only know ASCII blanks, while the service cleans
text with the full Unicode white-space set (no-break space, em space, CR, the
information separators, ...).  ``WS`` spells that set out so the same
expressions run inside Spark's generated code, with no Python in the loop.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.isspace() defines it: the ASCII controls
# TAB..CR, the separators FS/GS/RS/US, space, NEL and every Z* code point.
WS = r"[\t-\r\x1c-\x20\x85\p{Z}]"
NON_WS_RUN = r"[^\t-\r\x1c-\x20\x85\p{Z}]+"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: str | Column) -> Column:
    """Strip Unicode white space at both ends (``\\z`` so a final newline goes too)."""
    return F.regexp_replace(col_of(c), rf"^{WS}+|{WS}+\z", "")


def collapse_ws(c: str | Column) -> Column:
    """Turn every run of Unicode white space into one space, then trim."""
    return trim_ws(F.regexp_replace(col_of(c), f"{WS}+", " "))


def is_missing(c: str | Column, na_tokens) -> Column:
    """True for null or a whole value equal to one of the NA tokens (before any trim)."""
    x = col_of(c)
    return x.isNull() | x.isin(list(na_tokens))


def clean_field(c: str | Column, na_tokens) -> Column:
    """Missing values become ''; everything else has its white space collapsed."""
    return F.when(is_missing(c, na_tokens), F.lit("")).otherwise(collapse_ws(c))


def word_count(c: str | Column) -> Column:
    """Number of maximal runs of non-white-space characters; null stays null."""
    return F.regexp_count(col_of(c), F.lit(NON_WS_RUN)).cast("int")


def is_blank(c: str | Column) -> Column:
    """True for null or text made only of white space."""
    x = col_of(c)
    return x.isNull() | (trim_ws(x) == F.lit(""))


def any_of(conds) -> Column:
    conds = list(conds)
    return reduce(lambda a, b: a | b, conds) if conds else F.lit(False)


def normal_question(c: str | Column) -> Column:
    """Lower case, white space collapsed: the form used to spot repeated questions."""
    return collapse_ws(F.lower(col_of(c)))
