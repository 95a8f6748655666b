"""Data-quality reports on the store tables and the incoming review feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlens.functions.text import collapse_ws, is_blank, text_prefix

FEED_CONTENT = ["product_url", "page_seq", "pos", "rating", "date_text", "text", "pros", "cons"]

# DuckDB reference query for the store's repeated review groups (NULL-safe key).
REPEATED_STORE_REVIEWS_SQL = """
SELECT product_id, review_date, rating, left(coalesce(text, ''), 80) AS text_prefix,
       CAST(count(*) AS BIGINT) AS copies, min(id) AS first_id, max(ingested_at) AS last_ingested_at
FROM product_reviews GROUP BY 1, 2, 3, 4 HAVING count(*) > 1
"""

# DuckDB reference query for SKUs shared by disagreeing listings.
SKU_CONFLICTS_SQL = r"""
WITH p AS (SELECT trim(regexp_replace(sku, '{ws}+', ' ', 'g'), ' ') AS sku_norm, category_id, brand
           FROM catalog_products WHERE sku IS NOT NULL)
SELECT sku_norm, CAST(count(*) AS BIGINT) AS products, CAST(count(DISTINCT category_id) AS BIGINT) AS categories,
       CAST(count(DISTINCT brand) AS BIGINT) AS brands
FROM p WHERE sku_norm <> ''
GROUP BY sku_norm HAVING count(DISTINCT category_id) > 1 OR count(DISTINCT brand) > 1
"""

# DuckDB reference query for products lacking SKU or brand, per category.
PRODUCTS_MISSING_IDENTITY_SQL = r"""
SELECT category_id, CAST(count(*) AS BIGINT) AS products,
  CAST(count(*) FILTER (WHERE sku IS NULL OR regexp_full_match(sku, '{ws}*')) AS BIGINT) AS no_sku,
  CAST(count(*) FILTER (WHERE brand IS NULL OR regexp_full_match(brand, '{ws}*')) AS BIGINT) AS no_brand,
  CAST(count(*) FILTER (WHERE title IS NULL OR title = 'Unknown title') AS BIGINT) AS unknown_title
FROM catalog_products GROUP BY category_id
"""

# DuckDB reference query for category ids missing from the category table.
ORPHAN_CATEGORIES_SQL = """
SELECT p.category_id, CAST(count(*) AS BIGINT) AS products
FROM catalog_products p WHERE p.category_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM shop_categories c WHERE c.id = p.category_id)
GROUP BY p.category_id
"""

# DuckDB reference query for the per-batch feed audit (NULL equals NULL throughout).
FEED_BATCH_AUDIT_SQL = """
WITH b AS (SELECT batch_id, count(*) AS rows, max(fetched_at) AS latest FROM review_feed GROUP BY batch_id),
d AS (SELECT batch_id, sum(c - 1) AS exact_repeats FROM (
        SELECT batch_id, count(*) AS c FROM review_feed
        GROUP BY batch_id, product_url, page_seq, pos, fetched_at, rating, date_text, text, pros, cons) GROUP BY batch_id),
c AS (SELECT DISTINCT batch_id, product_url, page_seq, pos, rating, date_text, text, pros, cons FROM review_feed),
r AS (SELECT batch_id, count(*) FILTER (WHERE first_batch < batch_id) AS replays FROM (
        SELECT batch_id, min(batch_id) OVER (PARTITION BY product_url, page_seq, pos, rating, date_text, text, pros, cons)
               AS first_batch FROM c) GROUP BY batch_id),
l AS (SELECT f.batch_id, count(*) FILTER (WHERE f.fetched_at < b.latest - INTERVAL 1 DAY) AS late
      FROM review_feed f JOIN b USING (batch_id) GROUP BY f.batch_id)
SELECT b.batch_id, CAST(b.rows AS BIGINT) AS rows, CAST(d.exact_repeats AS BIGINT) AS exact_repeats,
       CAST(r.replays AS BIGINT) AS replays, CAST(l.late AS BIGINT) AS late
FROM b JOIN d USING (batch_id) JOIN r USING (batch_id) JOIN l USING (batch_id)
"""


def feed_batch_audit(feed: DataFrame) -> DataFrame:
    """Per batch: rows, exact re-deliveries, replays of earlier batches and late arrivals.

    Grouping treats NULL as equal to NULL, which is the comparison wanted here.
    """
    rows = feed.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows"), F.max("fetched_at").alias("_latest"))
    distinct_rows = (feed.groupBy(*feed.columns).agg(F.count(F.lit(1)).alias("_c"))
                     .groupBy("batch_id").agg(F.sum(F.col("_c") - 1).alias("exact_repeats")))
    contents = feed.select("batch_id", *FEED_CONTENT).distinct()
    first = contents.withColumn("_first", F.min("batch_id").over(Window.partitionBy(*FEED_CONTENT)))
    replays = first.groupBy("batch_id").agg(F.count_if(F.col("_first") < F.col("batch_id")).alias("replays"))
    late = (feed.select("batch_id", "fetched_at").join(rows.select("batch_id", "_latest"), "batch_id")
            .groupBy("batch_id")
            .agg(F.count_if(F.col("fetched_at") < F.col("_latest") - F.expr("INTERVAL 1 DAY")).alias("late")))
    return (rows.join(distinct_rows, "batch_id").join(replays, "batch_id").join(late, "batch_id")
            .select("batch_id", "rows", F.col("exact_repeats").cast("long"), "replays", "late"))


def repeated_store_reviews(reviews: DataFrame) -> DataFrame:
    """Groups of the store key (NULL equal to NULL) holding more than one row."""
    g = reviews.groupBy("product_id", "review_date", "rating", text_prefix("text").alias("text_prefix")).agg(
        F.count(F.lit(1)).alias("copies"), F.min("id").alias("first_id"),
        F.max("ingested_at").alias("last_ingested_at"))
    return g.where(F.col("copies") > 1)


def sku_conflicts(products: DataFrame) -> DataFrame:
    """SKUs whose listings disagree on category or brand."""
    p = products.select(collapse_ws("sku").alias("sku_norm"), "category_id", "brand").where(
        F.col("sku_norm").isNotNull() & (F.col("sku_norm") != ""))
    g = p.groupBy("sku_norm").agg(
        F.count(F.lit(1)).alias("products"), F.countDistinct("category_id").alias("categories"),
        F.countDistinct("brand").alias("brands"))
    return g.where((F.col("categories") > 1) | (F.col("brands") > 1))


def products_missing_identity(products: DataFrame) -> DataFrame:
    return products.groupBy("category_id").agg(
        F.count(F.lit(1)).alias("products"),
        F.count_if(is_blank("sku")).alias("no_sku"),
        F.count_if(is_blank("brand")).alias("no_brand"),
        F.count_if(F.col("title").isNull() | (F.col("title") == "Unknown title")).alias("unknown_title"))


def orphan_categories(products: DataFrame, categories: DataFrame) -> DataFrame:
    p = products.where(F.col("category_id").isNotNull()).select("category_id")
    c = categories.select(F.col("id").alias("category_id"))
    return p.join(c, "category_id", "left_anti").groupBy("category_id").agg(F.count(F.lit(1)).alias("products"))


SPEC_SKU_KEY = "Артикул"

# DuckDB reference query for SKUs that disagree with the article code in the specs.
SPEC_SKU_DISAGREEMENT_SQL = r"""
WITH p AS (
  SELECT id, sku, specs_json['Артикул'] AS spec_sku,
         trim(regexp_replace(sku, '{ws}+', ' ', 'g'), ' ') AS s1,
         trim(regexp_replace(specs_json['Артикул'], '{ws}+', ' ', 'g'), ' ') AS s2
  FROM catalog_products WHERE specs_json IS NOT NULL AND list_contains(map_keys(specs_json), 'Артикул')
)
SELECT id, sku, spec_sku, coalesce(lower(s1) = lower(s2), false) AS case_only
FROM p WHERE sku IS NOT NULL AND s1 <> '' AND s1 IS DISTINCT FROM s2
"""

# DuckDB reference query for the six store rules.
VALIDATE_REVIEW_STORE_SQL = r"""
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY product_id, review_date, rating, left(coalesce(text, ''), 80) ORDER BY id) AS k
  FROM product_reviews
), f AS (
  SELECT
    count(*) FILTER (WHERE rating IS NULL) AS rating_null,
    count(*) FILTER (WHERE rating < 1 OR rating > 5) AS rating_out_of_range,
    count(*) FILTER (WHERE review_date IS NULL) AS date_null,
    count(*) FILTER (WHERE regexp_full_match(coalesce(text, ''), '{ws}*') AND regexp_full_match(coalesce(pros, ''), '{ws}*')
                     AND regexp_full_match(coalesce(cons, ''), '{ws}*')) AS text_empty,
    count(*) FILTER (WHERE product_id NOT IN (SELECT id FROM catalog_products)) AS orphan_product,
    count(*) FILTER (WHERE k > 1) AS repeated_key
  FROM r
)
SELECT rule, CAST(rows AS BIGINT) AS rows FROM f
UNPIVOT (rows FOR rule IN (rating_null, rating_out_of_range, date_null, text_empty, orphan_product, repeated_key))
"""


def spec_sku_disagreement(products: DataFrame, key: str = SPEC_SKU_KEY) -> DataFrame:
    """Products whose stored SKU differs from the article code in their own specifications.

    Both sides are compared after white space collapse and case-sensitively, so a lower-cased
    copy counts as a disagreement; ``case_only`` marks pairs equal apart from letter case.
    Only products whose specs carry the key and whose SKU is non-empty are considered.
    """
    spec_raw = F.try_element_at(F.col("specs_json"), F.lit(key))
    spec, sku = collapse_ws(spec_raw), collapse_ws("sku")
    has_key = F.coalesce(F.array_contains(F.map_keys("specs_json"), key), F.lit(False))
    p = products.where(has_key & F.col("sku").isNotNull() & (sku != "") & ~sku.eqNullSafe(spec))
    return p.select("id", "sku", spec_raw.alias("spec_sku"),
                    F.coalesce(F.lower(sku) == F.lower(spec), F.lit(False)).alias("case_only"))


def review_rule_breaks(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """(review id, rule) for every store row breaking a rule the rating jobs rely on.

    Rules: rating_null, rating_out_of_range, date_null, text_empty (text, pros and cons all
    blank), orphan_product (no catalog product) and repeated_key (rows after the first of a
    store key, NULL equal to NULL). Repeats are found with a grouped count and a per-key
    minimum id, so a heavily repeated key is combined map-side.
    """
    ids = products.select(F.col("id").alias("product_id"), F.lit(True).alias("_known"))
    key = ["product_id", "review_date", "rating", "_prefix"]
    # What the rules need of the texts, so that these stay out of the joins.
    r = reviews.select("id", "product_id", "rating", "review_date", text_prefix("text").alias("_prefix"),
                       (is_blank("text") & is_blank("pros") & is_blank("cons")).alias("_empty"))
    first = (r.groupBy(*key).agg(F.min("id").alias("_first"))
             .select(*[F.col(c).alias("_k_" + c) for c in key], "_first"))
    x = (r.join(ids, "product_id", "left")
          .join(first, [F.col(c).eqNullSafe(F.col("_k_" + c)) for c in key], "left")
          .select("id", "product_id", "rating", "review_date", "_empty", "_known", "_first"))
    rules = {
        "rating_null": F.col("rating").isNull(),
        "rating_out_of_range": F.col("rating").isNotNull() & ((F.col("rating") < 1) | (F.col("rating") > 5)),
        "date_null": F.col("review_date").isNull(),
        "text_empty": F.col("_empty"),
        "orphan_product": F.col("_known").isNull(),
        "repeated_key": F.col("id") != F.col("_first"),
    }
    tagged = F.filter(F.array(*[F.when(c, F.lit(k)) for k, c in rules.items()]), lambda v: v.isNotNull())
    return x.select("id", F.explode(tagged).alias("rule"))


VALIDATION_RULES = ["rating_null", "rating_out_of_range", "date_null", "text_empty", "orphan_product", "repeated_key"]


def validate_review_store(reviews: DataFrame, products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows per rule, always all six rules; the breaking rows with their rule)."""
    breaks = review_rule_breaks(reviews, products)
    spark = reviews.sparkSession
    rules = spark.createDataFrame([(r, i) for i, r in enumerate(VALIDATION_RULES)], "rule string, _o int")
    counts = breaks.groupBy("rule").agg(F.count(F.lit(1)).alias("rows"))
    summary = (rules.join(counts, "rule", "left")
               .select("rule", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"), "_o")
               .orderBy("_o").drop("_o"))
    return summary, breaks
