"""Repairs and history of the store: repeated reviews, lost SKUs, changed identities, re-read products."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlens.functions.text import collapse_ws, ws_or_null
from starlens.operators import pages as P
from starlens.operators.store import KEY_COLS, review_key
from starlens.session import broadcast_if_small

# DuckDB reference query for the reviews that a merge removes.
MERGE_REPEATED_REVIEWS_SQL = """
WITH k AS (
  SELECT id, min(id) OVER (PARTITION BY product_id, review_date, rating, left(coalesce(text, ''), 80)) AS kept_id
  FROM product_reviews)
SELECT id, kept_id,
       (SELECT count(*) FROM model_outputs o WHERE o.review_id = k.id) AS outputs_moved,
       (SELECT count(*) FROM sentiment_labels l WHERE l.review_id = k.id) AS labels_moved
FROM k WHERE id <> kept_id
"""

# DuckDB reference query for the versions of each listing's SKU, brand and category.
PRODUCT_IDENTITY_HISTORY_SQL = """
WITH one AS (
  SELECT url, fetched_at, sku, brand, category_id FROM product_updates
  QUALIFY row_number() OVER (PARTITION BY url, fetched_at ORDER BY batch_id DESC, sku DESC NULLS LAST,
                             brand DESC NULLS LAST, category_id DESC NULLS LAST) = 1
), c AS (
  SELECT *, row_number() OVER w = 1 OR sku IS DISTINCT FROM lag(sku) OVER w
            OR brand IS DISTINCT FROM lag(brand) OVER w OR category_id IS DISTINCT FROM lag(category_id) OVER w AS begins
  FROM one WINDOW w AS (PARTITION BY url ORDER BY fetched_at)
)
SELECT url, CAST(row_number() OVER v AS INTEGER) AS version, sku, brand, category_id, fetched_at AS valid_from,
       lead(fetched_at) OVER v AS valid_to
FROM c WHERE begins WINDOW v AS (PARTITION BY url ORDER BY fetched_at)
"""

# DuckDB reference query for recovered SKUs; {ws} stands for the white space class.
RECOVER_MISSING_SKUS_SQL = r"""
WITH p AS (
  SELECT *, nullif(trim(regexp_replace(sku, '{ws}+', ' ', 'g'), ' '), '') AS s FROM catalog_products
), spelled AS (
  SELECT lower(s) AS word, s FROM p WHERE s IS NOT NULL GROUP BY s
  QUALIFY row_number() OVER (PARTITION BY lower(s) ORDER BY count(*) DESC, s COLLATE "C") = 1
), spec AS (
  SELECT p.id, nullif(trim(regexp_replace(specs_json[k.key], '{ws}+', ' ', 'g'), ' '), '') AS v, k.rank
  FROM p, (VALUES ('Артикул', 1), ('Код', 2), ('Код виробника', 3), ('Код товара', 4), ('Модель', 5), ('SKU', 6),
                  ('Part Number', 7)) k(key, rank) WHERE s IS NULL
), by_spec AS (SELECT id, arg_min(v, rank) AS v FROM spec WHERE v IS NOT NULL GROUP BY id),
words AS (
  SELECT id, unnest(string_split(t, ' ')) AS w, generate_subscripts(string_split(t, ' '), 1) AS i
  FROM (SELECT id, trim(regexp_replace(title, '{ws}+', ' ', 'g'), ' ') AS t FROM p WHERE s IS NULL)
), by_title AS (SELECT id, arg_min(spelled.s, i) AS v FROM words JOIN spelled ON word = lower(w) GROUP BY id)
SELECT p.id, coalesce(a.v, b.v) AS recovered_sku,
       CASE WHEN a.v IS NOT NULL THEN 'specs' WHEN b.v IS NOT NULL THEN 'title' ELSE 'none' END AS source,
       (SELECT count(*) FROM product_reviews r WHERE r.product_id = p.id) AS reviews
FROM p LEFT JOIN by_spec a ON a.id = p.id LEFT JOIN by_title b ON b.id = p.id WHERE p.s IS NULL
"""


# ---------------------------------------------------------------- repeated reviews

def repeated_reviews(reviews: DataFrame) -> DataFrame:
    """(id, kept_id) of stored reviews that repeat one with a smaller id.

    The store's key decides, with NULL equal to NULL. Only keys held more than once are joined back, so
    the many single reviews meet a small table.
    """
    keyed = reviews.select("id", *review_key())
    firsts = (keyed.groupBy(*KEY_COLS).agg(F.min("id").alias("kept_id"), F.count(F.lit(1)).alias("_n"))
              .where(F.col("_n") > 1).select("kept_id", *[F.col(c).alias("_" + c) for c in KEY_COLS]))
    same = [F.col(c).eqNullSafe(F.col("_" + c)) for c in KEY_COLS]
    return keyed.join(firsts, same).where(F.col("id") != F.col("kept_id")).select("id", "kept_id")


def without_repeats(reviews: DataFrame, removed: DataFrame) -> DataFrame:
    return reviews.join(broadcast_if_small(removed.select("id")), "id", "left_anti")


def moved_to_kept(rows: DataFrame, removed: DataFrame) -> DataFrame:
    """Rows about reviews, where those of removed reviews now name the review that stays."""
    r = broadcast_if_small(removed.select(F.col("id").alias("_id"), "kept_id"))
    return rows.join(r, F.col("review_id") == F.col("_id"), "left").select(
        *[F.coalesce("kept_id", "review_id").alias(c) if c == "review_id" else F.col(c) for c in rows.columns])


def moved_counts(removed: DataFrame, outputs: DataFrame, labels: DataFrame) -> DataFrame:
    """Each removed review with the number of model outputs and labels that it hands over."""
    ids = broadcast_if_small(removed.select(F.col("id").alias("review_id")))

    def counts(rows: DataFrame, name: str) -> DataFrame:
        return (rows.select("review_id").join(ids, "review_id", "left_semi")
                .groupBy(F.col("review_id").alias("id")).agg(F.count(F.lit(1)).alias(name)))

    found = removed.join(counts(outputs, "outputs_moved"), "id", "left").join(counts(labels, "labels_moved"), "id", "left")
    return found.select("id", "kept_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                                           for c in ("outputs_moved", "labels_moved")])


# ---------------------------------------------------------------- products

def recover_missing_skus(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """A SKU for every product without one: from its specifications, else from a known SKU in its title.

    Titles are compared word by word with the SKUs of all products, ignoring case; the spelling most
    products use is returned. ``reviews`` counts the stored reviews that a recovered SKU brings back.
    """
    known = (products.select(ws_or_null("sku").alias("sku")).where(F.col("sku").isNotNull())
             .groupBy("sku").agg(F.count(F.lit(1)).alias("_n"))
             .groupBy(F.lower("sku").alias("word"))
             .agg(F.min(F.struct(-F.col("_n"), F.col("sku").alias("sku")))["sku"].alias("known_sku")))
    from_specs = F.coalesce(*[ws_or_null(F.try_element_at("specs_json", F.lit(k))) for k in P.SKU_SPEC_KEYS])
    missing = products.where(ws_or_null("sku").isNull()).select("id", "title", from_specs.alias("spec_sku"))
    words = missing.where(F.col("spec_sku").isNull()).select(
        "id", F.posexplode(F.split(F.lower(collapse_ws("title")), " ")).alias("pos", "word"))
    from_title = words.join(known, "word").groupBy("id").agg(F.min_by("known_sku", "pos").alias("title_sku"))
    counts = reviews.groupBy(F.col("product_id").alias("id")).agg(F.count(F.lit(1)).alias("reviews"))
    return missing.join(from_title, "id", "left").join(counts, "id", "left").select(
        "id", F.coalesce("spec_sku", "title_sku").alias("recovered_sku"),
        F.when(F.col("spec_sku").isNotNull(), "specs").when(F.col("title_sku").isNotNull(), "title")
         .otherwise("none").alias("source"),
        F.coalesce("reviews", F.lit(0)).cast("long").alias("reviews"))


def product_identity_history(updates: DataFrame) -> DataFrame:
    """Versions of each listing's SKU, brand and category with the time each was valid.

    Of records fetched at the same moment the one of the latest batch counts. That choice is a partial
    aggregate, so the window below sorts one narrow row per listing and fetch.
    """
    identity = ["sku", "brand", "category_id"]
    latest = F.max(F.struct("batch_id", *identity)).alias("r")
    fetched = updates.groupBy("url", "fetched_at").agg(latest).select(
        "url", "fetched_at", F.struct(*[F.col(f"r.{c}").alias(c) for c in identity]).alias("now"))
    in_time = Window.partitionBy("url").orderBy("fetched_at")
    begins = fetched.withColumn("before", F.lag("now").over(in_time)).where(~F.col("now").eqNullSafe(F.col("before")))
    return begins.select("url", F.row_number().over(in_time).alias("version"), "now.*",
                         F.col("fetched_at").alias("valid_from"), F.lead("fetched_at").over(in_time).alias("valid_to"))


# Attributes that are read again from pages, with the store's name for each.
PAGE_ATTRIBUTES = {"title": "title", "brand": "brand", "sku": "sku", "description_text": "description_text",
                   "specs": "specs_json"}


def refresh_products_from_pages(products: DataFrame, pages: DataFrame) -> DataFrame:
    """Attributes of every stored product as its newest saved page gives them, and what they change.

    The newest pages are chosen without their HTML, which is then read for those pages only. Specification
    maps are equal when they hold the same entries in any order.
    """
    newest = P.latest_product_pages(pages).select("page_id", F.col("product_url").alias("url")).join(
        products.select("url"), "url", "left_semi")
    chosen = pages.where(F.col("kind") == "product").join(broadcast_if_small(newest.select("page_id")), "page_id", "left_semi")
    found = P.resolve_identity(P.parse_product_pages(chosen)).withColumnRenamed("specs_json", "specs")
    stored = products.select("id", "url", *[F.col(c).alias("_" + c) for c in PAGE_ATTRIBUTES.values()])

    def comparable(attribute: str, column: str):
        return F.sort_array(F.map_entries(column)) if attribute == "specs" else F.col(column)

    changed = [F.when(~comparable(a, a).eqNullSafe(comparable(a, "_" + c)), F.lit(a)) for a, c in PAGE_ATTRIBUTES.items()]
    return stored.join(found, F.col("url") == F.col("product_url")).select(
        "id", "url", "page_id", *PAGE_ATTRIBUTES, "description_html",
        F.array_compact(F.array(*changed)).alias("changed"))


def with_refreshed_attributes(products: DataFrame, refreshed: DataFrame) -> DataFrame:
    """The product table with refreshed values; ids, categories and products without pages stay as they are."""
    new = {**{c: a for a, c in PAGE_ATTRIBUTES.items()}, "description_html": "description_html"}
    r = refreshed.select("id", F.lit(True).alias("_hit"), *[F.col(a).alias("_" + c) for c, a in new.items()])
    hit = F.coalesce("_hit", F.lit(False))
    return products.join(r, "id", "left").select(
        *[F.when(hit, F.col("_" + c)).otherwise(F.col(c)).alias(c) if c in new else F.col(c) for c in products.columns])
