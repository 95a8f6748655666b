"""The analysis dataset ``raw_reviews``: stored reviews joined to products and categories, cleaned."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.functions.text import clip_rating, is_blank, ws_or_empty, ws_or_null

RAW_REVIEW_COLUMNS = [
    "review_id", "product_id", "rating", "text", "pros", "cons", "review_date", "review_url",
    "product_pk", "product_name", "brand", "sku", "product_url", "category_id", "category_name",
]

# DuckDB reference query for the dataset: the same joins and cleaning rules in SQL, with
# {ws} standing for the white space class.
EXTRACT_REVIEW_DATASET_SQL = r"""
WITH j AS (
  SELECT r.id AS review_id, r.product_id, r.rating, r.text AS rtext, r.pros, r.cons,
         r.review_date, r.source_url, p.id AS product_pk, p.title, p.brand, p.sku, p.url,
         p.category_id, c.name AS category_name
  FROM product_reviews r JOIN catalog_products p ON p.id = r.product_id
  LEFT JOIN shop_categories c ON c.id = p.category_id
), n AS (
  SELECT *,
    trim(regexp_replace(coalesce(rtext, ''), '{ws}+', ' ', 'g'), ' ') AS t,
    trim(regexp_replace(coalesce(pros, ''), '{ws}+', ' ', 'g'), ' ') AS pr,
    trim(regexp_replace(coalesce(cons, ''), '{ws}+', ' ', 'g'), ' ') AS co,
    trim(regexp_replace(coalesce(sku, ''), '{ws}+', ' ', 'g'), ' ') AS sku_n
  FROM j WHERE rating IS NOT NULL
), e AS (
  SELECT *, regexp_replace(t || CASE WHEN pr <> '' THEN chr(10) || 'Pros: ' || pr ELSE '' END
                             || CASE WHEN co <> '' THEN chr(10) || 'Cons: ' || co ELSE '' END,
                           '^{ws}+|{ws}+$', '', 'g') AS eff
  FROM n WHERE sku_n <> ''
)
SELECT review_id, product_id, CAST(least(greatest(rating, 1), 5) AS INTEGER) AS rating,
       eff AS text, pros, cons, review_date,
       trim(regexp_replace(coalesce(source_url, ''), '{ws}+', ' ', 'g'), ' ') AS review_url,
       product_pk,
       trim(regexp_replace(coalesce(title, ''), '{ws}+', ' ', 'g'), ' ') AS product_name,
       trim(regexp_replace(coalesce(brand, ''), '{ws}+', ' ', 'g'), ' ') AS brand,
       sku_n AS sku,
       trim(regexp_replace(coalesce(url, ''), '{ws}+', ' ', 'g'), ' ') AS product_url,
       category_id,
       trim(regexp_replace(coalesce(category_name, ''), '{ws}+', ' ', 'g'), ' ') AS category_name
FROM e WHERE eff <> ''
"""


def effective_text(text, pros, cons):
    """Body, then '\\nPros: …' and '\\nCons: …' when non-empty, stripped at both ends.

    The parts are already collapsed and trimmed, so joining the non-empty ones with a newline
    gives the stripped result without another pass over the text.
    """
    t, p, c = ws_or_null(text), ws_or_null(pros), ws_or_null(cons)
    return F.concat_ws("\n", t, F.concat(F.lit("Pros: "), p), F.concat(F.lit("Cons: "), c))


def extract_review_dataset(reviews: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Join reviews to their product and category and apply the cleaning rules.

    Product and category columns are cleaned on their own (much smaller) side before the join;
    the review side drops rows with no rating or no text at all using a cheap anchored blank
    test, and builds the effective text once per surviving row. The product join is a
    shuffle on product_id at scale (adaptive skew handling splits the hot product), or a
    broadcast when the planner's statistics put the product side under the threshold; the
    category table is small and broadcast the same way. Repeated reviews stay repeated.
    """
    r = (reviews.where(F.col("rating").isNotNull()
                       & ~(is_blank("text") & is_blank("pros") & is_blank("cons")))
                .select(F.col("id").alias("review_id"), "product_id", "rating",
                        effective_text(F.col("text"), F.col("pros"), F.col("cons")).alias("text"),
                        "pros", "cons", "review_date", ws_or_empty("source_url").alias("review_url")))
    p = (products.select(F.col("id").alias("product_pk"), ws_or_empty("title").alias("product_name"),
                         ws_or_empty("brand").alias("brand"), ws_or_empty("sku").alias("sku"),
                         ws_or_empty("url").alias("product_url"), "category_id")
                 .where(F.col("sku") != ""))
    c = categories.select(F.col("id").alias("cat_id"), ws_or_empty("name").alias("cat_name"))
    joined = (r.join(p, r["product_id"] == p["product_pk"], "inner")
               .join(c, F.col("category_id") == F.col("cat_id"), "left"))
    return joined.select(
        "review_id", "product_id", clip_rating("rating").alias("rating"), "text", "pros", "cons",
        "review_date", "review_url", "product_pk", "product_name", "brand", "sku", "product_url",
        "category_id", F.coalesce(F.col("cat_name"), F.lit("")).alias("category_name"),
    )
