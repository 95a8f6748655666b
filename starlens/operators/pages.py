"""Extraction jobs over saved pages.

Each page is parsed once by :func:`parse_pages` (a ``mapInPandas`` step; pages are
independent, so this never shuffles). The returned arrays are then cut, filtered, numbered and
paired with Spark array expressions inside the same row, so kept positions and star pairing
need no window or join.
"""

from __future__ import annotations

from typing import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starlens.functions import jsonld
from starlens.functions.html import parse_page
from starlens.functions.text import WS_CLASS, contains_any, is_blank, strip_ws
from starlens.functions.urls import comments_url, source_product_id
from starlens.session import dealt_out, ship_package

# Lower-cased markers of anti-bot challenge pages.
CHALLENGE_MARKERS = [
    "cf-chl-", "/cdn-cgi/challenge", "/cdn-cgi/l/chk_captcha", "managed challenge",
    "just a moment", "checking your browser", "cf-ray",
]
REVIEW_MARKER_UA = "Відгук від покупця."
REVIEW_MARKER_RU = "Отзыв от покупателя."
REPLY_MARKERS = ["Відповісти", "Ответить"]
PROS_LABEL, CONS_LABEL = "Переваги:", "Недоліки:"
# Lines that carry seller, series, colour or memory details rather than the review body.
DETAIL_LINE_MARKERS = ["Продавець:", "Серія:", "Колір:", "Вбудована пам'ять:"]
# Spec keys that name the brand, and those that name the article code, in priority order.
BRAND_SPEC_KEYS = ["Бренд", "Brand", "Виробник", "Производитель", "Марка"]
SKU_SPEC_KEYS = ["Артикул", "Код", "Код виробника", "Код товара", "Модель", "SKU", "Part Number"]
MAX_REVIEW_PAGES = 200
# Pages whose parsed pieces a Python worker holds at a time.
PARSED_AT_ONCE = 100
# DuckDB reference query for the newest product page per product URL.
LATEST_PRODUCT_PAGES_SQL = """
SELECT product_url, arg_max(page_id, (fetched_at, batch_id, page_id)) AS page_id,
       arg_max(batch_id, (fetched_at, batch_id, page_id)) AS batch_id, max(fetched_at) AS fetched_at,
       CAST(count(*) AS BIGINT) AS pages
FROM page_snapshots WHERE kind = 'product' AND product_url IS NOT NULL GROUP BY product_url
"""

# DuckDB reference query for the kept review pages of each product fetch.
LIMIT_REVIEW_PAGES_SQL = """
WITH r AS (
  SELECT page_id, batch_id, product_url, page_url, page_seq,
         row_number() OVER (PARTITION BY batch_id, product_url ORDER BY page_seq, page_id) AS idx,
         row_number() OVER (PARTITION BY batch_id, product_url, page_url ORDER BY page_seq, page_id) AS seen
  FROM page_snapshots WHERE kind = 'reviews'
), s AS (
  SELECT *, min(CASE WHEN seen > 1 THEN idx END) OVER (PARTITION BY batch_id, product_url) AS stop FROM r
)
SELECT page_id, batch_id, product_url, page_url, page_seq FROM s
WHERE idx < coalesce(stop, 2147483647) AND idx <= 200
"""

# DuckDB reference query for products rejected because a review page is a challenge page.
QUARANTINE_BLOCKED_PAGES_SQL = """
SELECT product_url, CAST(count(*) AS BIGINT) AS blocked_pages, min(page_id) AS first_blocked_page_id
FROM page_snapshots
WHERE kind = 'reviews' AND product_url IS NOT NULL AND (
  contains(lower(html), 'cf-chl-') OR contains(lower(html), '/cdn-cgi/challenge')
  OR contains(lower(html), '/cdn-cgi/l/chk_captcha') OR contains(lower(html), 'managed challenge')
  OR contains(lower(html), 'just a moment') OR contains(lower(html), 'checking your browser')
  OR contains(lower(html), 'cf-ray'))
GROUP BY product_url
"""


_PAIR = T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.StringType())])
_PARTS = {
    "lines": [T.StructField("lines", T.ArrayType(T.StringType()))],
    "links": [T.StructField("links", T.ArrayType(T.StringType()))],
    "product": [
        T.StructField("title", T.StringType()), T.StructField("description_text", T.StringType()),
        T.StructField("description_html", T.StringType()),
        T.StructField("spec_pairs", T.ArrayType(_PAIR)), T.StructField("jsonld", T.ArrayType(jsonld.PRODUCT)),
    ],
    "stars": [T.StructField("star_styles", T.ArrayType(T.StringType()))],
}


def in_pieces(batches: Iterator[pd.DataFrame], rows: int = PARSED_AT_ONCE) -> Iterator[pd.DataFrame]:
    """The batches cut into pieces of at most ``rows`` rows."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.iloc[start:start + rows]


def parse_pages(pages: DataFrame, want: tuple[str, ...], keep: tuple[str, ...] = (),
                pieces_of_kind: dict[str, tuple[str, ...]] | None = None) -> DataFrame:
    """Parse each page's HTML once and return the requested pieces next to ``page_id``.

    Only ``page_id``, ``html`` and the ``keep`` columns enter Python, so the scan stays pruned. With
    ``pieces_of_kind`` a page gives only the pieces of its ``kind`` (one of ``keep``), the others are NULL.
    """
    want_set = frozenset(want)
    of_kind = {k: frozenset(v) for k, v in (pieces_of_kind or {}).items()}
    ship_package(pages.sparkSession)
    base = dealt_out(pages.select("page_id", *keep, "html"))
    fields = [f for f in base.schema.fields if f.name != "html"]
    for part in want:
        fields.extend(_PARTS[part])
    schema = T.StructType(fields)
    names = [f.name for f in schema.fields]
    passthrough = ["page_id", *keep]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in in_pieces(batches):
            kinds = pdf["kind"] if of_kind else [None] * len(pdf)
            parsed = [parse_page(h, of_kind.get(k, want_set)) for h, k in zip(pdf["html"], kinds)]
            out = pd.DataFrame({c: pdf[c].values for c in passthrough})
            for name in names:
                if name not in passthrough:
                    out[name] = [p.get(name) for p in parsed]
            yield out[names]

    return base.mapInPandas(run, schema)


def _pages_of(pages: DataFrame, kind: str) -> DataFrame:
    return pages.where(F.col("kind") == kind)


# ---------------------------------------------------------------- links and gating

def extract_category_links(pages: DataFrame) -> DataFrame:
    """Anchors with a non-empty href containing '/p' on category pages, numbered per page."""
    parsed = parse_pages(_pages_of(pages, "category"), ("links",))
    return parsed.select("page_id", F.posexplode("links").alias("pos", "href")).select(
        "page_id", F.col("pos").cast("int").alias("pos"), "href")


def is_blocked(html: Column) -> Column:
    return contains_any(F.lower(html), CHALLENGE_MARKERS)


def with_html_verdicts(pages: DataFrame) -> DataFrame:
    """Adds what the page rules need of the HTML: is it ``blank``, is it a review page's ``challenge``."""
    return pages.withColumn("blank", is_blank("html")).withColumn(
        "challenge", (F.col("kind") == "reviews") & is_blocked(F.col("html")))


def blocked_products(pages: DataFrame) -> DataFrame:
    """Products with at least one challenge page among their review pages."""
    return challenged_products(with_html_verdicts(pages))


def challenged_products(judged: DataFrame) -> DataFrame:
    """:func:`blocked_products` of pages that already carry their verdicts."""
    return (judged.where(F.col("challenge") & F.col("product_url").isNotNull())
            .groupBy("product_url")
            .agg(F.count(F.lit(1)).alias("blocked_pages"), F.min("page_id").alias("first_blocked_page_id")))


def quarantine_blocked_pages(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good pages, rejected products). One blocked review page rejects every page of its product.

    The rejected set is one row per product, so the anti join against it is a shuffle of the
    pages on product_url, or a broadcast when adaptive execution measures it small.
    """
    rejected = blocked_products(pages)
    good = pages.join(rejected.select("product_url"), "product_url", "left_anti")
    return good, rejected


def limit_review_pages(pages: DataFrame, max_pages: int = MAX_REVIEW_PAGES) -> DataFrame:
    """Per (batch_id, product_url): review pages in order until the first repeated page URL.

    The first ``max_pages`` are taken first, which Spark cuts before the shuffle, so a run of any length
    brings few rows to a task. A repeated URL among them ends the run.
    """
    order = ["page_seq", "page_id"]
    run = Window.partitionBy("batch_id", "product_url")
    first = (pages.where(F.col("kind") == "reviews").select("page_id", "batch_id", "product_url", "page_url", "page_seq")
             .withColumn("_idx", F.row_number().over(run.orderBy(*order))).where(F.col("_idx") <= max_pages))
    same_url = Window.partitionBy("batch_id", "product_url", "page_url").orderBy(*order)
    repeat = first.withColumn("_repeat", F.when(F.row_number().over(same_url) > 1, F.col("_idx")))
    return (repeat.withColumn("_stop", F.min("_repeat").over(run)).where("_stop IS NULL OR _idx < _stop")
            .select("page_id", "batch_id", "product_url", "page_url", "page_seq"))


# ---------------------------------------------------------------- product pages

def _first_spec(specs: Column, keys: list[str]) -> Column:
    return F.coalesce(*[F.try_element_at(specs, F.lit(k)) for k in keys])


def specs_map(pairs: Column) -> Column:
    """Pairs to a map where a later pair wins over an earlier one with the same key; no pairs → NULL."""
    indexed = F.transform(pairs, lambda p, i: F.struct(p["key"].alias("key"), p["value"].alias("value"), i.alias("i")))
    last = F.filter(indexed, lambda p: ~F.exists(indexed, lambda q: (q["key"] == p["key"]) & (q["i"] > p["i"])))
    entries = F.transform(last, lambda p: F.struct(p["key"].alias("key"), p["value"].alias("value")))
    return F.when(F.size(pairs) > 0, F.map_from_entries(entries))


def parse_product_pages(pages: DataFrame) -> DataFrame:
    return parse_pages(_pages_of(pages, "product"), ("product",), keep=("product_url",))


def extract_title_description(pages: DataFrame) -> DataFrame:
    p = parse_product_pages(pages)
    return p.select("page_id", "product_url", "title", "description_text", "description_html")


def extract_product_specs(pages: DataFrame) -> DataFrame:
    p = parse_product_pages(pages)
    return p.select("page_id", "product_url", specs_map(F.col("spec_pairs")).alias("specs"))


def _declared_products(pages: DataFrame) -> DataFrame:
    parsed = parse_product_pages(pages)
    return parsed.select("page_id", F.posexplode("jsonld").alias("pos", "item"))


def extract_jsonld_products(pages: DataFrame) -> DataFrame:
    """Products declared in the JSON-LD of product pages, numbered per page."""
    item = F.col("item")
    return _declared_products(pages).select(
        "page_id", F.col("pos").cast("int").alias("pos"), jsonld.brand_name(item).alias("brand"),
        *[jsonld.written_text(item[name]).alias(name) for name in ("sku", "mpn")],
        jsonld.written_text(jsonld.offer_sku(item)).alias("offer_sku"))


def extract_jsonld_offers(pages: DataFrame) -> DataFrame:
    """Offers of the declared products, numbered per product, with price, currency and availability."""
    offers = _declared_products(pages).select(
        "page_id", F.col("pos").cast("int").alias("item_pos"), F.posexplode("item.offers").alias("pos", "offer"))
    offer = F.col("offer")
    return offers.select(
        "page_id", "item_pos", F.col("pos").cast("int").alias("pos"), jsonld.written_text(offer["sku"]).alias("sku"),
        jsonld.amount(offer["price"]).alias("price"), jsonld.written_text(offer["priceCurrency"]).alias("currency"),
        jsonld.written_text(offer["availability"]).alias("availability"))


def resolve_identity(parsed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Brand and SKU per parsed product page: JSON-LD items, then spec keys, then the title."""
    items = F.col("jsonld")
    brands = F.array_compact(F.transform(items, jsonld.brand_name))
    ids = F.array_compact(F.flatten(F.transform(items, lambda item: F.array(
        *[jsonld.identifier(value) for value in (item["sku"], item["mpn"], jsonld.offer_sku(item))]))))
    specs = specs_map(F.col("spec_pairs"))
    title_word = F.when(F.col("title").isNotNull(), F.substring_index(F.col("title"), " ", 1))
    return parsed.select(
        "page_id", "product_url",
        source_product_id(F.col("product_url")).alias("source_product_id"),
        F.coalesce(F.col("title"), F.lit("Unknown title")).alias("title"),
        F.coalesce(F.get(brands, 0), _first_spec(specs, BRAND_SPEC_KEYS), title_word).alias("brand"),
        F.coalesce(F.get(ids, 0), _first_spec(specs, SKU_SPEC_KEYS)).alias("sku"),
        "description_html", "description_text", specs.alias("specs_json"), *keep,
    )


def resolve_product_identity(pages: DataFrame) -> DataFrame:
    r = resolve_identity(parse_product_pages(pages))
    return r.select("page_id", "product_url", "source_product_id", "title", "brand", "sku")


# ---------------------------------------------------------------- review pages

def _quoted(marker: str) -> str:
    return "\\Q" + marker + "\\E"


def chunks_of(lines: Column) -> Column:
    """Split the page text into review chunks (preamble dropped, replies cut, stripped)."""
    text = F.array_join(lines, "\n")
    parts = F.when(F.instr(text, REVIEW_MARKER_UA) > 0, F.split(text, _quoted(REVIEW_MARKER_UA), -1)) \
             .otherwise(F.split(text, _quoted(REVIEW_MARKER_RU), -1))
    parts = F.filter(parts, lambda _, i: i > 0)

    def cut(p):
        for m in REPLY_MARKERS:
            p = F.substring_index(p, m, 1)
        return strip_ws(p)

    return F.transform(parts, cut)


def segment_reviews(pages: DataFrame) -> DataFrame:
    parsed = parse_pages(_pages_of(pages, "reviews"), ("lines",))
    return (parsed.select("page_id", F.posexplode(chunks_of(F.col("lines"))).alias("pos", "chunk"))
                  .select("page_id", F.col("pos").cast("int").alias("pos"), "chunk"))


_DATE_IN_CHUNK = "(?U)\\b([0-9]{1,2}" + WS_CLASS + "+[^0-9]+" + WS_CLASS + "+[0-9]{4})\\b"


def _after(chunk: Column, label: str) -> Column:
    return F.get(F.split(chunk, _quoted(label), 2), 1)


def review_fields(chunk: Column) -> Column:
    """struct(date_text, text, pros, cons) of one chunk."""
    date = F.nullif(strip_ws(F.regexp_extract(chunk, _DATE_IN_CHUNK, 1)), F.lit(""))
    pros = F.when(F.instr(chunk, PROS_LABEL) > 0,
                  strip_ws(F.substring_index(_after(chunk, PROS_LABEL), CONS_LABEL, 1)))
    cons = F.when(F.instr(chunk, CONS_LABEL) > 0, strip_ws(_after(chunk, CONS_LABEL)))
    lines = F.transform(F.split(chunk, "\n", -1), lambda ln: strip_ws(ln))
    body_lines = F.filter(
        lines,
        lambda ln: (ln != "") & ~ln.isin(PROS_LABEL, CONS_LABEL) & ~contains_any(ln, DETAIL_LINE_MARKERS))
    body = F.get(body_lines, 0)
    return F.struct(date.alias("date_text"), body.alias("text"), pros.alias("pros"), cons.alias("cons"))


def kept_reviews(lines: Column) -> Column:
    """Fields of every chunk that has a body, pros or cons, in chunk order."""
    fields = F.transform(chunks_of(lines), review_fields)

    def non_empty(c):
        return F.coalesce(c != "", F.lit(False))

    return F.filter(fields, lambda f: non_empty(f["text"]) | non_empty(f["pros"]) | non_empty(f["cons"]))


def extract_review_fields(pages: DataFrame) -> DataFrame:
    parsed = parse_pages(_pages_of(pages, "reviews"), ("lines",))
    return (parsed.select("page_id", F.posexplode(kept_reviews(F.col("lines"))).alias("kept_pos", "r"))
                  .select("page_id", F.col("kept_pos").cast("int").alias("kept_pos"), "r.date_text",
                          "r.text", "r.pros", "r.cons"))


_WIDTH = "width:(?:calc\\()?([0-9]+(?:\\.[0-9]+)?)%?"


def rating_from_style(style: Column) -> Column:
    """Stars from a widget's CSS width: 5 × pct / 100, rounded half to even, clamped to 1..5."""
    s = F.lower(F.regexp_replace(style, " ", ""))
    num = F.regexp_extract(s, _WIDTH, 1)
    pct = F.when(num != "", num).try_cast("double")
    stars = F.bround(F.lit(5.0) * pct / F.lit(100.0), 0)
    return F.when(pct.isNotNull(), F.least(F.greatest(stars, F.lit(1.0)), F.lit(5.0)).cast("int"))


def extract_star_ratings(pages: DataFrame) -> DataFrame:
    parsed = parse_pages(_pages_of(pages, "reviews"), ("stars",))
    return (parsed.select("page_id", F.posexplode("star_styles").alias("pos", "style"))
                  .select("page_id", F.col("pos").cast("int").alias("pos"),
                          rating_from_style(F.col("style")).alias("rating")))


def aligned_reviews(parsed: DataFrame) -> DataFrame:
    """Pair the i-th kept review of a page with the i-th star widget of the same page."""
    stars = F.transform(F.col("star_styles"), rating_from_style)
    kept = kept_reviews(F.col("lines"))
    paired = F.transform(kept, lambda r, i: F.struct(i.alias("kept_pos"), F.get(stars, i).alias("rating"),
                                                      r["date_text"].alias("date_text"), r["text"].alias("text"),
                                                      r["pros"].alias("pros"), r["cons"].alias("cons")))
    return (parsed.select("*", F.explode(paired).alias("r"))
                  .select("page_id", F.col("r.kept_pos").cast("int").alias("kept_pos"), "product_url",
                          comments_url(F.col("product_url")).alias("source_url"),
                          "r.rating", "r.date_text", "r.text", "r.pros", "r.cons",
                          *[c for c in parsed.columns if c not in
                            ("page_id", "product_url", "lines", "star_styles")]))


def align_ratings(pages: DataFrame) -> DataFrame:
    parsed = parse_pages(_pages_of(pages, "reviews"), ("lines", "stars"), keep=("product_url",))
    return aligned_reviews(parsed).select(
        "page_id", "kept_pos", "product_url", "source_url", "rating", "date_text", "text", "pros", "cons")


# ---------------------------------------------------------------- page loading and coverage

VALID_KINDS = ["category", "product", "reviews"]


def load_page_snapshots(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted pages, rejected page_id with reason), first failing rule wins.

    Rules in order: no_html, bad_kind, no_product_url, repeated_page (a page_id already seen on
    a row with an earlier fetched_at, then smaller batch_id).
    """
    accepted, rejected = split_by_rules(with_html_verdicts(pages))
    return accepted.select(*pages.columns), rejected


def split_by_rules(judged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """:func:`load_page_snapshots` of pages that already carry their verdicts; they need no HTML."""
    w = Window.partitionBy("page_id").orderBy("fetched_at", "batch_id")
    reason = (F.when(F.col("blank"), "no_html")
               .when(~F.coalesce(F.col("kind").isin(VALID_KINDS), F.lit(False)), "bad_kind")
               .when(F.col("kind").isin("product", "reviews") & F.col("product_url").isNull(), "no_product_url")
               .when(F.col("_seen") > 1, "repeated_page"))
    tagged = judged.withColumn("_seen", F.row_number().over(w)).withColumn("reason", reason)
    accepted = tagged.where(F.col("reason").isNull()).drop("_seen", "reason")
    return accepted, tagged.where(F.col("reason").isNotNull()).select("page_id", "reason")


def latest_product_pages(pages: DataFrame) -> DataFrame:
    """Newest product page per product URL (fetched_at, then batch_id, then page_id) and page count."""
    p = pages.where((F.col("kind") == "product") & F.col("product_url").isNotNull())
    best = F.max(F.struct("fetched_at", "batch_id", "page_id")).alias("b")
    return (p.groupBy("product_url").agg(best, F.count(F.lit(1)).alias("pages"))
             .select("product_url", "b.page_id", "b.batch_id", "b.fetched_at", "pages"))


def page_fetch_coverage(pages: DataFrame, max_pages: int = MAX_REVIEW_PAGES) -> DataFrame:
    """Per (product_url, batch_id): saved, kept and blocked pages and a refetch status."""
    p = pages.where(F.col("product_url").isNotNull()).select(
        "page_id", "product_url", "batch_id", "kind",
        F.when(F.col("kind") == "reviews", is_blocked(F.col("html"))).alias("_blocked"))
    kept = limit_review_pages(pages.where(F.col("product_url").isNotNull()), max_pages).select(
        "page_id", F.lit(True).alias("_kept"))
    x = p.join(kept, "page_id", "left")
    rev = F.col("kind") == "reviews"
    agg = x.groupBy("product_url", "batch_id").agg(
        F.count_if(F.col("kind") == "product").alias("product_pages"),
        F.count_if(rev).alias("review_pages"),
        F.count_if(rev & F.coalesce(F.col("_kept"), F.lit(False))).alias("kept_review_pages"),
        F.count_if(rev & F.col("_blocked")).alias("blocked_pages"),
    )
    status = (F.when(F.col("blocked_pages") > 0, "blocked")
               .when(F.col("product_pages") == 0, "no_product_page").otherwise("ok"))
    return agg.withColumn("status", status)
