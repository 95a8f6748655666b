"""White space, prefix and clipping expressions shared by the jobs.

Spark's ``\\s`` and ``trim`` do not match Python's idea of white space (no-break space, the
information separators, newlines for ``trim``), so one explicit class is used everywhere.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.isspace() accepts: tab..carriage return, the information
# separators U+001C..U+001F, space, NEL, no-break space, Ogham space, the U+2000..U+200A
# spaces, line and paragraph separators, narrow no-break, medium math and ideographic space.
WS_CLASS = (
    "[\\t\\n\\u000B\\f\\r\\u001C-\\u0020\\u0085\\u00A0\\u1680\\u2000-\\u200A"
    "\\u2028\\u2029\\u202F\\u205F\\u3000]"
)
# The same class in RE2 syntax, for DuckDB reference queries.
WS_CLASS_RE2 = (
    "[\\t\\n\\x0B\\f\\r\\x1C-\\x20\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def collapse_ws(col: Column | str) -> Column:
    """Runs of white space to one space, then trimmed; NULL stays NULL."""
    return F.trim(F.regexp_replace(_c(col), WS_CLASS + "+", " "))


def ws_or_empty(col: Column | str) -> Column:
    """NULL to '', white space runs collapsed to one space, trimmed."""
    return F.coalesce(collapse_ws(col), F.lit(""))


def ws_or_null(col: Column | str) -> Column:
    """White space collapsed and trimmed; empty results become NULL."""
    return F.nullif(collapse_ws(col), F.lit(""))


def strip_ws(col: Column | str) -> Column:
    """Strip leading and trailing white space (Python ``str.strip``); inner text is kept."""
    return F.regexp_replace(_c(col), "^" + WS_CLASS + "+|" + WS_CLASS + "+$", "")


def is_blank(col: Column | str) -> Column:
    """True for NULL or white-space-only strings (an anchored match that stops at the first letter)."""
    c = _c(col)
    return c.isNull() | c.rlike("^" + WS_CLASS + "*$")


def norm_text(col: Column | str) -> Column:
    """Collapsed, trimmed and lower-cased text, the comparison form for duplicate searches."""
    return F.lower(collapse_ws(col))


def clip_rating(col: Column | str) -> Column:
    """Clip an integer star rating to 1..5, keeping NULL as NULL (``least`` alone skips NULL)."""
    c = _c(col)
    return F.when(c.isNotNull(), F.least(F.greatest(c, F.lit(1)), F.lit(5)).cast("int"))


def clip_unit(col: Column | str, lo: float = 0.0, hi: float = 1.0) -> Column:
    c = _c(col)
    return F.when(c.isNotNull(), F.least(F.greatest(c, F.lit(lo)), F.lit(hi)))


def text_prefix(col: Column | str, n: int = 80) -> Column:
    """The store's de-duplication prefix: first ``n`` characters, NULL read as ''."""
    return F.substring(F.coalesce(_c(col), F.lit("")), 1, n)


def contains_any(col: Column | str, markers: list[str]) -> Column:
    c = _c(col)
    out = F.lit(False)
    for m in markers:
        out = out | c.contains(m)
    return out
