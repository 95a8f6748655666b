"""Review analytics: product stats, time series, drift, duplicates and spec usage.

Aggregations over reviews are pre-aggregated to (product, month) or (sku, month) before any
join or window, so a hot product collapses map-side into a handful of rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlens.functions.text import WS_CLASS, clip_rating, collapse_ws, norm_text
from starlens.operators.sentiment import is_logistics
from starlens.session import dealt_out, new_run_dir

# DuckDB reference query for per-product rating stats.
PRODUCT_RATING_STATS_SQL = """
SELECT p.id, CAST(count(r.rating) AS BIGINT) AS reviews_count,
       avg(least(greatest(r.rating, 1), 5)) AS rating_avg
FROM catalog_products p LEFT JOIN product_reviews r ON r.product_id = p.id AND r.rating IS NOT NULL
GROUP BY p.id
"""

# DuckDB reference query for monthly review volume per category.
MONTHLY_REVIEW_VOLUME_SQL = """
SELECT p.category_id, CAST(date_trunc('month', r.review_date) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS reviews, CAST(count(r.rating) AS BIGINT) AS rated,
       avg(CASE WHEN r.rating IS NOT NULL THEN least(greatest(r.rating, 1), 5) END) AS avg_rating
FROM product_reviews r JOIN catalog_products p ON p.id = r.product_id
WHERE r.review_date IS NOT NULL
GROUP BY 1, 2
"""

# DuckDB reference query for texts copied across products.
DUPLICATE_REVIEW_TEXTS_SQL = r"""
WITH n AS (
  SELECT id, product_id, lower(trim(regexp_replace(text, '{ws}+', ' ', 'g'), ' ')) AS text_norm
  FROM product_reviews WHERE text IS NOT NULL
)
SELECT text_norm, CAST(count(DISTINCT product_id) AS BIGINT) AS products,
       CAST(count(*) AS BIGINT) AS reviews, min(id) AS first_id
FROM n WHERE length(text_norm) >= 20
GROUP BY text_norm HAVING count(DISTINCT product_id) >= 3
"""

# DuckDB reference query for spec key usage per category.
SPEC_KEY_FREQUENCY_SQL = """
WITH p AS (SELECT id, category_id, specs_json FROM catalog_products WHERE specs_json IS NOT NULL),
tot AS (SELECT category_id, count(*) AS n FROM p GROUP BY category_id),
k AS (SELECT category_id, unnest(map_keys(specs_json)) AS spec_key FROM p)
SELECT k.category_id, k.spec_key, CAST(count(*) AS BIGINT) AS products,
       count(*) / any_value(tot.n) AS share
FROM k JOIN tot ON tot.category_id IS NOT DISTINCT FROM k.category_id
GROUP BY k.category_id, k.spec_key
"""

# DuckDB reference query for trailing three-month SKU ratings over the view raw_reviews.
ROLLING_SKU_RATING_SQL = """
WITH m AS (
  SELECT sku, CAST(date_trunc('month', review_date) AS DATE) AS month, count(*) AS n, sum(rating) AS s
  FROM raw_reviews WHERE review_date IS NOT NULL GROUP BY 1, 2
)
SELECT a.sku, a.month, CAST(sum(b.n) AS BIGINT) AS reviews_3m, sum(b.s) / sum(b.n) AS avg_3m
FROM m a JOIN m b ON a.sku = b.sku AND b.month BETWEEN a.month - INTERVAL 2 MONTH AND a.month
GROUP BY a.sku, a.month
"""

# DuckDB reference query for drift alerts over the view raw_reviews.
RATING_DRIFT_ALERTS_SQL = """
WITH d AS (SELECT * FROM raw_reviews WHERE review_date IS NOT NULL),
mx AS (SELECT max(review_date) AS latest FROM d),
g AS (
  SELECT sku,
    CAST(count(*) FILTER (WHERE review_date > latest - INTERVAL 90 DAY) AS BIGINT) AS recent_n,
    avg(rating) FILTER (WHERE review_date > latest - INTERVAL 90 DAY) AS recent_avg,
    CAST(count(*) FILTER (WHERE review_date <= latest - INTERVAL 90 DAY) AS BIGINT) AS earlier_n,
    avg(rating) FILTER (WHERE review_date <= latest - INTERVAL 90 DAY) AS earlier_avg
  FROM d, mx GROUP BY sku
)
SELECT *, recent_avg - earlier_avg AS drift FROM g
WHERE recent_n >= 5 AND earlier_n >= 5 AND abs(recent_avg - earlier_avg) >= 1.0
"""

# DuckDB reference query for the monthly logistics share over the view raw_reviews.
LOGISTICS_SHARE_BY_MONTH_SQL = """
WITH d AS (
  SELECT category_id, CAST(date_trunc('month', review_date) AS DATE) AS month,
    ((contains(lower(text), 'доставка') OR contains(lower(text), 'нова пошта') OR contains(lower(text), 'кур''єр')
      OR contains(lower(text), 'упаковк') OR contains(lower(text), 'сервіс') OR contains(lower(text), 'менеджер')
      OR contains(lower(text), 'оплата') OR contains(lower(text), 'кредит') OR contains(lower(text), 'розстрочк')
      OR contains(lower(text), 'повернен') OR contains(lower(text), 'гаранті') OR contains(lower(text), 'обмін'))
     AND length(text) < 150) AS logistics
  FROM raw_reviews WHERE review_date IS NOT NULL
)
SELECT category_id, month, CAST(count(*) AS BIGINT) AS reviews,
       CAST(count(*) FILTER (WHERE logistics) AS BIGINT) AS logistics,
       count(*) FILTER (WHERE logistics) / count(*) AS share
FROM d GROUP BY category_id, month
"""


# DuckDB reference query for the top pros and cons terms per category and side.
TOP_PROS_CONS_TERMS_SQL = r"""
WITH r AS (SELECT r.id, p.category_id, r.pros, r.cons FROM product_reviews r JOIN catalog_products p ON p.id = r.product_id),
t AS (
  SELECT DISTINCT id, category_id, 'pros' AS side,
         lower(trim(regexp_replace(unnest(string_split(coalesce(pros, ''), ',')), '{ws}+', ' ', 'g'), ' ')) AS term FROM r
  UNION ALL
  SELECT DISTINCT id, category_id, 'cons' AS side,
         lower(trim(regexp_replace(unnest(string_split(coalesce(cons, ''), ',')), '{ws}+', ' ', 'g'), ' ')) AS term FROM r
), c AS (SELECT category_id, side, term, count(*) AS reviews FROM t WHERE term <> '' GROUP BY ALL)
SELECT category_id, side, CAST(rank AS INTEGER) AS rank, term, CAST(reviews AS BIGINT) AS reviews FROM (
  SELECT *, row_number() OVER (PARTITION BY category_id, side ORDER BY reviews DESC, term COLLATE "C") AS rank FROM c)
WHERE rank <= 10
"""


def month_of(date: Column) -> Column:
    return F.trunc(date, "month")


def product_rating_stats(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per stored product: count and mean of its clipped, non-NULL ratings (0 and NULL when none)."""
    stats = (reviews.where(F.col("rating").isNotNull())
             .groupBy("product_id")
             .agg(F.count(F.lit(1)).alias("n"), F.avg(clip_rating("rating")).alias("rating_avg")))
    out = products.select("id").join(stats, products["id"] == stats["product_id"], "left")
    return out.select("id", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("reviews_count"), "rating_avg")


def monthly_review_volume(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Per (category_id, month): reviews, rated reviews and mean clipped rating."""
    per_product = (reviews.where(F.col("review_date").isNotNull())
                   .groupBy("product_id", month_of(F.col("review_date")).alias("month"))
                   .agg(F.count(F.lit(1)).alias("reviews"), F.count("rating").alias("rated"),
                        F.sum(clip_rating("rating")).alias("stars")))
    p = products.select(F.col("id").alias("product_id"), "category_id")
    joined = per_product.join(p, "product_id", "inner")
    agg = joined.groupBy("category_id", "month").agg(
        F.sum("reviews").cast("long").alias("reviews"), F.sum("rated").cast("long").alias("rated"),
        F.sum("stars").alias("stars"))
    return agg.select("category_id", "month", "reviews", "rated",
                      F.when(F.col("rated") > 0, F.col("stars") / F.col("rated")).alias("avg_rating"))


def rolling_sku_rating(raw_reviews: DataFrame) -> DataFrame:
    """Per (sku, month with reviews): count and mean rating over that month and the two before."""
    monthly = (raw_reviews.where(F.col("review_date").isNotNull())
               .groupBy("sku", month_of(F.col("review_date")).alias("month"))
               .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s")))
    mi = F.year("month") * 12 + F.month("month")
    w = Window.partitionBy("sku").orderBy(mi).rangeBetween(-2, 0)
    return monthly.select(
        "sku", "month", F.sum("n").over(w).cast("long").alias("reviews_3m"),
        (F.sum("s").over(w) / F.sum("n").over(w)).alias("avg_3m"))


def rating_drift_alerts(raw_reviews: DataFrame, days: int = 90, min_n: int = 5, min_drift: float = 1.0) -> DataFrame:
    """SKUs whose mean rating over the last ``days`` moved by ``min_drift`` stars against the rest."""
    dated = raw_reviews.where(F.col("review_date").isNotNull())
    latest = dated.agg(F.max("review_date")).scalar()
    recent = F.col("review_date") > F.date_sub(latest, days)
    agg = dated.groupBy("sku").agg(
        F.count_if(recent).alias("recent_n"), F.avg(F.when(recent, F.col("rating"))).alias("recent_avg"),
        F.count_if(~recent).alias("earlier_n"), F.avg(F.when(~recent, F.col("rating"))).alias("earlier_avg"))
    out = agg.withColumn("drift", F.col("recent_avg") - F.col("earlier_avg"))
    return out.where((F.col("recent_n") >= min_n) & (F.col("earlier_n") >= min_n) & (F.abs("drift") >= min_drift))


def logistics_share_by_month(raw_reviews: DataFrame) -> DataFrame:
    """Per (category_id, month): reviews, short logistics complaints and their share."""
    agg = (raw_reviews.where(F.col("review_date").isNotNull())
           .groupBy("category_id", month_of(F.col("review_date")).alias("month"))
           .agg(F.count(F.lit(1)).alias("reviews"), F.count_if(is_logistics(F.col("text"))).alias("logistics")))
    return agg.withColumn("share", F.col("logistics") / F.col("reviews"))


def duplicate_review_texts(reviews: DataFrame, min_products: int = 3, min_chars: int = 20) -> DataFrame:
    """Normalized texts (at least ``min_chars``) used by reviews of ``min_products`` or more products."""
    n = (reviews.where(F.col("text").isNotNull())
         .select("id", "product_id", norm_text("text").alias("text_norm"))
         .where(F.length("text_norm") >= min_chars))
    per_product = n.groupBy("text_norm", "product_id").agg(F.count(F.lit(1)).alias("c"), F.min("id").alias("m"))
    agg = per_product.groupBy("text_norm").agg(
        F.count(F.lit(1)).alias("products"), F.sum("c").cast("long").alias("reviews"), F.min("m").alias("first_id"))
    return agg.where(F.col("products") >= min_products)


def word_shingles(text: Column, k: int = 3) -> tuple[Column, Column]:
    """(word count, distinct 3-word shingles) of lower-cased text split on white space runs.

    Shingles are built by zipping the word array with itself shifted by one and two words,
    so each review costs time linear in its length.
    """
    if k != 3:
        raise ValueError("only 3-word shingles are supported")
    words = F.filter(F.split(F.lower(text), WS_CLASS + "+"), lambda w: w != "")
    n = F.size(words)
    pairs = F.zip_with(words, F.slice(words, 2, n), lambda a, b: F.when(b.isNotNull(), F.concat(a, F.lit(" "), b)))
    triples = F.zip_with(pairs, F.slice(words, 3, n), lambda ab, c: F.when(c.isNotNull(), F.concat(ab, F.lit(" "), c)))
    sh = F.array_distinct(F.filter(triples, lambda x: x.isNotNull()))
    return n, sh


def shingled_reviews(reviews: DataFrame, min_words: int = 30) -> DataFrame:
    """Reviews of ``min_words`` or more words with their shingle hashes and normalized text.

    The result is written once to the work folder, since the search reads it several times.
    """
    n, sh = word_shingles(F.col("text"))
    reviews = dealt_out(reviews.select("id", "product_id", "text"))
    r = (reviews.where(F.col("text").isNotNull())
         .select("id", "product_id", "text", n.alias("n_words"))
         .where(F.col("n_words") >= min_words))
    r = r.select("id", "product_id", norm_text("text").alias("norm"),
                 F.array_distinct(F.transform(sh, lambda s: F.xxhash64(s))).alias("h"))
    path = new_run_dir(reviews.sparkSession, "shingles")
    r.write.parquet(path)
    return reviews.sparkSession.read.parquet(path)


def jaccard(a: Column, b: Column) -> Column:
    inter = F.size(F.array_intersect(a, b))
    return inter / (F.size(a) + F.size(b) - inter)


def distinct_texts(shingled: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(one row per distinct normalized text of a product, review ids per such text).

    Identical texts are never reported as near-duplicates of each other, so the pair search runs
    over distinct texts only; a text copied thousands of times costs one row, not a quadratic
    number of candidate pairs.
    """
    reps = (shingled.groupBy("product_id", "norm")
            .agg(F.min("id").alias("id"), F.first("h").alias("h")))
    members = shingled.select(F.col("id").alias("member"), "product_id", "norm")
    return reps, members


def verify_pairs(candidates: DataFrame, shingled: DataFrame, threshold: float) -> DataFrame:
    """Exact Jaccard of candidate pairs; keep pairs at or above ``threshold`` with different norm texts."""
    a = shingled.select(F.col("id").alias("id_a"), F.col("h").alias("ha"), F.col("norm").alias("na"))
    b = shingled.select(F.col("id").alias("id_b"), F.col("h").alias("hb"), F.col("norm").alias("nb"))
    x = candidates.join(a, "id_a").join(b, "id_b").withColumn("similarity", jaccard(F.col("ha"), F.col("hb")))
    return (x.where((F.col("similarity") >= threshold) & (F.col("na") != F.col("nb")))
             .select("id_a", "id_b", "product_id", "similarity", "na", "nb"))


def expand_to_reviews(text_pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Every review pair behind each matched pair of distinct texts, ordered id_a < id_b."""
    ma = members.select(F.col("member").alias("x"), "product_id", F.col("norm").alias("na"))
    mb = members.select(F.col("member").alias("y"), "product_id", F.col("norm").alias("nb"))
    pairs = (text_pairs.select("product_id", "na", "nb", "similarity")
             .join(ma, ["product_id", "na"]).join(mb, ["product_id", "nb"]))
    return pairs.select(F.least("x", "y").alias("id_a"), F.greatest("x", "y").alias("id_b"),
                        "product_id", "similarity")


def with_part_keys(sets: DataFrame, threshold: float) -> DataFrame:
    """``sets`` with a row for each ``key``; any two sets ``h`` with Jaccard >= ``threshold`` have a key in common.

    Such sets of a and b elements differ in at most (a + b)(1 - t)/(1 + t) of them. Dealt into one part more than
    that by their hash, they agree in a whole part. The number of parts follows from the range of sizes a set is
    in. Sizes of similar sets lie in one range or in neighbouring ones, so a set has keys for its own and the next.
    """
    width = math.log(1 / threshold) + 1e-9  # a little wide, so that rounding never puts a range between them
    own = F.floor(F.log(F.size("h")) / width)
    most_different = 2 * F.exp((F.col("size_range") + 1) * width) * ((1 - threshold) / (1 + threshold))
    ranged = sets.withColumn("h", F.sort_array("h")).withColumn("size_range", F.explode(F.array(own, own + 1))).withColumn(
        "parts", F.floor(most_different + 1e-6) + 1)
    keys = F.transform(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), lambda part: F.xxhash64(
        "size_range", part, F.filter("h", lambda x: F.pmod(x, F.col("parts")) == part)))
    return ranged.withColumn("key", F.explode(keys)).drop("size_range", "parts")


def near_duplicate_reviews(reviews: DataFrame, threshold: float = 0.9, min_words: int = 30) -> DataFrame:
    """Exact near-duplicate pairs per product, without enumerating all pairs.

    The search runs over each product's distinct normalized texts. Texts that have a whole part of their
    shingles in common (:func:`with_part_keys`) are compared. No similar pair is missed, and texts that only share
    common phrases rarely meet, however many reviews a product has. Matched texts are then expanded to their
    reviews.
    """
    reps, members = distinct_texts(shingled_reviews(reviews, min_words))
    keys = with_part_keys(reps, threshold).select("id", "product_id", F.size("h").alias("n"), "key")
    left, right = [keys.select(F.col("id").alias(f"id_{side}"), "product_id", "key", F.col("n").alias(f"n_{side}")) for side in "ab"]
    cand = (left.join(right, ["product_id", "key"])
            .where((F.col("id_a") < F.col("id_b"))
                   & (F.col("n_b") >= F.lit(threshold) * F.col("n_a"))
                   & (F.col("n_a") >= F.lit(threshold) * F.col("n_b")))
            .select("id_a", "id_b", "product_id").distinct())
    return expand_to_reviews(verify_pairs(cand, reps, threshold), members)


def spec_key_frequency(products: DataFrame) -> DataFrame:
    """Per (category_id, spec key): products having the key and their share of the category."""
    p = products.where(F.col("specs_json").isNotNull()).select("category_id", "specs_json")
    totals = p.groupBy("category_id").agg(F.count(F.lit(1)).alias("_n"))
    keys = (p.select("category_id", F.explode(F.map_keys("specs_json")).alias("spec_key"))
             .groupBy("category_id", "spec_key").agg(F.count(F.lit(1)).alias("products")))
    out = keys.join(totals, keys["category_id"].eqNullSafe(totals["category_id"]), "inner")
    return out.select(keys["category_id"], "spec_key", "products", (F.col("products") / F.col("_n")).alias("share"))


def top_pros_cons_terms(reviews: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """Most mentioned pros and cons terms per category (comma-separated items, lower-cased).

    A term counts once per review and side. Counts are a partial-then-final aggregation per
    (product, side, term) before the join to products, then per (category, side, term); the
    top ``k`` per (category, side) are kept (a top-k report), ties by term.
    """
    def terms(col: str, side: str) -> DataFrame:
        items = F.filter(F.transform(F.split(F.coalesce(F.col(col), F.lit("")), ","),
                                     lambda t: F.lower(collapse_ws(t))), lambda t: t != "")
        return reviews.select("product_id", F.lit(side).alias("side"),
                              F.explode(F.array_distinct(items)).alias("term"))

    per_product = (terms("pros", "pros").unionByName(terms("cons", "cons"))
                   .groupBy("product_id", "side", "term").agg(F.count(F.lit(1)).alias("c")))
    p = products.select(F.col("id").alias("product_id"), "category_id")
    counts = (per_product.join(p, "product_id").groupBy("category_id", "side", "term")
              .agg(F.sum("c").cast("long").alias("reviews")))
    w = Window.partitionBy("category_id", "side").orderBy(F.col("reviews").desc(), F.col("term"))
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("category_id", "side", "rank", "term", "reviews")


# DuckDB reference query for the rating rollup over raw_reviews, with exact counts of SKUs.
RATING_ROLLUP_SQL = """
WITH r AS (SELECT *, CAST(date_trunc('month', review_date) AS DATE) AS month FROM raw_reviews),
levels AS (
  SELECT 1 AS level, category_id, NULL AS brand, CAST(NULL AS DATE) AS month, count(*) AS reviews, avg(rating) AS avg_rating,
         count(DISTINCT sku) AS skus_estimate FROM r GROUP BY category_id
  UNION ALL SELECT 2, category_id, brand, NULL, count(*), avg(rating), count(DISTINCT sku) FROM r GROUP BY category_id, brand
  UNION ALL SELECT 3, category_id, brand, month, count(*), avg(rating), count(DISTINCT sku) FROM r GROUP BY category_id, brand, month
)
SELECT 0 AS level, NULL AS category_id, NULL AS brand, NULL AS month, count(*) AS reviews, avg(rating) AS avg_rating,
       count(DISTINCT sku) AS skus_estimate FROM r
UNION ALL SELECT * FROM levels
"""

# Sketches count up to 2^14 different values exactly, more of them within about one percent.
SKETCH_LOG_SIZE = 14


def rating_rollup(raw: DataFrame) -> DataFrame:
    """Reviews, mean rating and reviewed SKUs by category, brand and month, with totals at every level.

    Reviews are read once, for the finest level. Its counts, sums and sketches of distinct SKUs add up to
    those of every other level. ``level`` is the number of columns a row groups by.
    """
    groups = ["category_id", "brand", "month"]
    path = new_run_dir(raw.sparkSession, "rating_rollup")
    (raw.withColumn("month", F.trunc("review_date", "month")).groupBy(*groups)
        .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("stars"), F.theta_sketch_agg("sku", SKETCH_LOG_SIZE).alias("skus"))
        .write.parquet(path))
    finest = raw.sparkSession.read.parquet(path)
    totals = [F.coalesce(F.sum("n"), F.lit(0)).alias("reviews"), (F.sum("stars") / F.sum("n")).alias("avg_rating"),
              F.coalesce(F.theta_sketch_estimate(F.theta_union_agg("skus", SKETCH_LOG_SIZE)), F.lit(0)).cast("long").alias("skus_estimate")]
    # Each group left out of a level adds a bit to its grouping id.
    level = 3 - F.bit_count(F.grouping_id())
    below = finest.rollup(*groups).agg(level.cast("int").alias("level"), *totals).where("level > 0")
    overall = finest.agg(*totals).select(F.lit(0).alias("level"), *[F.lit(None).cast(finest.schema[c].dataType).alias(c) for c in groups],
                                         "reviews", "avg_rating", "skus_estimate")
    return overall.unionByName(below)
