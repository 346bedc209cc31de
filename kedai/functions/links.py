"""Profile links for cited venue handles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kedai.functions.text import col_of

# White space removed by a browser's String.prototype.trim: TAB, LF, VT, FF, CR,
# every space separator, the line and paragraph separators and the byte-order mark.
JS_WS = r"[\t\n\x0b\x0c\r\x20\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000\ufeff]"

PROFILE_PREFIX = "https://www.instagram.com/"


def profile_url(name: str | Column, prefix: str = PROFILE_PREFIX) -> Column:
    """URL for a cited name: full links pass through, handles become profile links.

    Null, blank, or a handle that is empty once '@'s and slashes are stripped
    gives null.
    """
    raw = F.regexp_replace(col_of(name), rf"^{JS_WS}+|{JS_WS}+\z", "")
    handle = F.regexp_replace(F.regexp_replace(raw, r"^@+", ""), r"^/+|/+\z", "")
    return (
        F.when(raw.isNull() | (raw == F.lit("")), F.lit(None).cast("string"))
        .when(raw.startswith("http://") | raw.startswith("https://"), raw)
        .when(handle == F.lit(""), F.lit(None).cast("string"))
        .otherwise(F.concat(F.lit(prefix), handle, F.lit("/")))
    )
