"""URL expressions: canonical product URLs, reviews URLs, the shop's product id, link filtering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starlens.functions.text import strip_ws

DEFAULT_BASE = "https://shop.example"
# Sub-pages of a product that are not product pages themselves.
SUBPAGE_MARKERS = ["/comments/", "/questions/", "/characteristics/", "/seller/"]
PRODUCT_ID_PATTERN = "/p([0-9]+)/"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def cut_query(col: Column | str) -> Column:
    """Everything before the first '?'."""
    return F.substring_index(_c(col), "?", 1)


def canonical_product_url(col: Column | str) -> Column:
    """Cut at the first '?', drop every trailing '/', then append exactly one '/'."""
    return F.concat(F.regexp_replace(cut_query(col), r"/+\z", ""), F.lit("/"))


def comments_url(col: Column | str) -> Column:
    """The reviews URL of a product: its canonical URL plus 'comments/'."""
    return F.concat(canonical_product_url(col), F.lit("comments/"))


def source_product_id(col: Column | str) -> Column:
    """Digits of the first '/p<digits>/' in the URL, else NULL."""
    return F.nullif(F.regexp_extract(_c(col), PRODUCT_ID_PATTERN, 1), F.lit(""))


def product_link(href: Column | str, base: str = DEFAULT_BASE) -> Column:
    """Normalize a harvested anchor into a product URL, or NULL when it is not one.

    The base is prefixed only when the raw href starts with '/'; the query is cut and white
    space stripped after that; sub-pages are dropped; '/p<digits>/' must already be present
    before the trailing '/' is added (so '/x/p12' is dropped); fragments are kept.
    """
    h = _c(href)
    absolute = F.when(h.startswith("/"), F.concat(F.lit(base), h)).otherwise(h)
    cut = strip_ws(cut_query(absolute))
    bad = F.lit(False)
    for marker in SUBPAGE_MARKERS:
        bad = bad | cut.contains(marker)
    ok = (h.isNotNull() & (h != "") & ~bad & cut.rlike(PRODUCT_ID_PATTERN))
    finished = F.when(cut.endswith("/"), cut).otherwise(F.concat(cut, F.lit("/")))
    return F.when(ok, finished)
