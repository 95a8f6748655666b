"""Empirical-Bayes smoothing of per-SKU star ratings toward category star distributions.

Everything is computed from *rating slices*: additive star counts at the grain
(sku, category_id, category_name, brand). Slices are one partial-then-final aggregation of the
reviews and are small next to them; histograms, modal metadata and priors all come from the
slices, and new reviews only add to them (see :mod:`starlens.streaming.smoothing`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlens.session import broadcast_if_small


STARS = [1, 2, 3, 4, 5]
PRIOR_STRENGTH = 20.0
SLICE_KEYS = ["sku", "category_id", "category_name", "brand"]
N_COLS = [f"n_{k}" for k in STARS]

# DuckDB reference query for the smoothed ratings over raw_reviews (a view). Modes pick the
# most frequent non-NULL value, smallest on ties.
SMOOTH_SKU_RATINGS_SQL = """
WITH r AS (SELECT * FROM raw_reviews),
hist AS (
  SELECT sku,
    CAST(count(*) FILTER (WHERE rating = 1) AS BIGINT) AS n_1,
    CAST(count(*) FILTER (WHERE rating = 2) AS BIGINT) AS n_2,
    CAST(count(*) FILTER (WHERE rating = 3) AS BIGINT) AS n_3,
    CAST(count(*) FILTER (WHERE rating = 4) AS BIGINT) AS n_4,
    CAST(count(*) FILTER (WHERE rating = 5) AS BIGINT) AS n_5,
    CAST(count(*) AS BIGINT) AS reviews_count, avg(rating) AS rating_raw, sum(rating) AS s
  FROM r GROUP BY sku
),
m_cat AS (
  SELECT sku, category_id FROM (
    SELECT sku, category_id, row_number() OVER (PARTITION BY sku ORDER BY count(*) DESC, category_id) AS rn
    FROM r WHERE category_id IS NOT NULL GROUP BY sku, category_id) WHERE rn = 1
),
m_name AS (
  SELECT sku, category_name FROM (
    SELECT sku, category_name, row_number() OVER (PARTITION BY sku ORDER BY count(*) DESC, category_name) AS rn
    FROM r WHERE category_name IS NOT NULL GROUP BY sku, category_name) WHERE rn = 1
),
m_brand AS (
  SELECT sku, brand FROM (
    SELECT sku, brand, row_number() OVER (PARTITION BY sku ORDER BY count(*) DESC, brand) AS rn
    FROM r WHERE brand IS NOT NULL GROUP BY sku, brand) WHERE rn = 1
),
cat_prior AS (SELECT category_id, avg(rating) AS m FROM r WHERE category_id IS NOT NULL GROUP BY category_id),
global_prior AS (SELECT coalesce(avg(rating), 3.0) AS m FROM r)
SELECT h.sku, h.n_1, h.n_2, h.n_3, h.n_4, h.n_5, h.reviews_count, c.category_id,
       n.category_name, b.brand, h.rating_raw,
       (h.s + 20.0 * coalesce(cp.m, g.m)) / (h.reviews_count + 20.0) AS rating_smoothed
FROM hist h LEFT JOIN m_cat c USING (sku) LEFT JOIN m_name n USING (sku)
LEFT JOIN m_brand b USING (sku) LEFT JOIN cat_prior cp ON cp.category_id = c.category_id
CROSS JOIN global_prior g
"""

# DuckDB reference query for the published priors over the view raw_reviews.
CATEGORY_STAR_PRIORS_SQL = """
WITH pools AS (
  SELECT 'global' AS scope, CAST(NULL AS BIGINT) AS category_id, rating FROM raw_reviews
  UNION ALL
  SELECT 'category', category_id, rating FROM raw_reviews WHERE category_id IS NOT NULL
), g AS (
  SELECT scope, category_id, count(rating) AS n,
    count(*) FILTER (WHERE rating = 1) AS c1, count(*) FILTER (WHERE rating = 2) AS c2,
    count(*) FILTER (WHERE rating = 3) AS c3, count(*) FILTER (WHERE rating = 4) AS c4,
    count(*) FILTER (WHERE rating = 5) AS c5
  FROM pools GROUP BY scope, category_id
  UNION ALL
  SELECT 'global', NULL, 0, 0, 0, 0, 0, 0 WHERE NOT EXISTS (SELECT 1 FROM raw_reviews)
)
SELECT scope, category_id, CAST(n AS BIGINT) AS reviews,
  CASE WHEN n > 0 THEN 20.0 * c1 / n ELSE 4.0 END AS alpha_1,
  CASE WHEN n > 0 THEN 20.0 * c2 / n ELSE 4.0 END AS alpha_2,
  CASE WHEN n > 0 THEN 20.0 * c3 / n ELSE 4.0 END AS alpha_3,
  CASE WHEN n > 0 THEN 20.0 * c4 / n ELSE 4.0 END AS alpha_4,
  CASE WHEN n > 0 THEN 20.0 * c5 / n ELSE 4.0 END AS alpha_5,
  CASE WHEN n > 0 THEN (1.0 * c1 + 2 * c2 + 3 * c3 + 4 * c4 + 5 * c5) / n ELSE 3.0 END AS prior_mean
FROM g
"""

# DuckDB reference query for the top-k smoothing adjustments over the view products_agg.
LARGEST_RATING_ADJUSTMENTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY abs(rating_smoothed - rating_raw) DESC, sku COLLATE "C") AS INTEGER) AS rank,
       sku, reviews_count, rating_raw, rating_smoothed, rating_smoothed - rating_raw AS adjustment
FROM products_agg ORDER BY abs(rating_smoothed - rating_raw) DESC, sku COLLATE "C" LIMIT 20
"""


def star_counts(rating: Column) -> list[Column]:
    return [F.count_if(rating == k).alias(f"n_{k}") for k in STARS]


def rating_slices(raw_reviews: DataFrame) -> DataFrame:
    """Star counts per (sku, category_id, category_name, brand)."""
    return raw_reviews.groupBy(*SLICE_KEYS).agg(*star_counts(F.col("rating")))


def add_slices(current: DataFrame, delta: DataFrame) -> DataFrame:
    """Sum two slice tables; counts are additive so order of arrival does not matter."""
    both = current.select(*SLICE_KEYS, *N_COLS).unionByName(delta.select(*SLICE_KEYS, *N_COLS))
    return both.groupBy(*SLICE_KEYS).agg(*[F.sum(c).cast("long").alias(c) for c in N_COLS])


def negated_slices(slices: DataFrame) -> DataFrame:
    """Counts to take back, for :func:`add_slices`."""
    return slices.select(*SLICE_KEYS, *[(-F.col(c)).alias(c) for c in N_COLS])


def _total(prefix: str = "") -> Column:
    return sum((F.col(f"{prefix}n_{k}") for k in STARS), F.lit(0))


def _weighted_sum(prefix: str = "") -> Column:
    return sum((F.col(f"{prefix}n_{k}") * k for k in STARS), F.lit(0))


def star_priors(slices: DataFrame, strength: float = PRIOR_STRENGTH) -> DataFrame:
    """The global prior (category_id NULL) and one prior per non-NULL category.

    alpha_k = strength × share of k stars in the pool; prior_mean = Σ k·alpha_k / strength.
    Both come from one per-category aggregate (the NULL category is its own group and counts
    only toward the global pool). An empty dataset gives a uniform global prior.
    """
    sums = [F.sum(c).cast("long").alias(c) for c in N_COLS]
    per_cat = slices.groupBy("category_id").agg(*sums)
    cat = (per_cat.where(F.col("category_id").isNotNull())
           .select(F.lit("category").alias("scope"), "category_id", *N_COLS))
    glob = per_cat.agg(*sums).select(F.lit("global").alias("scope"),
                                     F.lit(None).cast("long").alias("category_id"), *N_COLS)
    pools = glob.unionByName(cat).withColumn("reviews", F.coalesce(_total(), F.lit(0)).cast("long"))
    alphas = [
        F.when(F.col("reviews") > 0, F.lit(strength) * F.coalesce(F.col(f"n_{k}"), F.lit(0)) / F.col("reviews"))
         .otherwise(F.lit(strength / len(STARS))).alias(f"alpha_{k}")
        for k in STARS
    ]
    out = pools.select("scope", "category_id", "reviews", *alphas)
    mean = sum((F.col(f"alpha_{k}") * k for k in STARS), F.lit(0.0)) / F.lit(strength)
    return out.withColumn("prior_mean", mean)


MODE_COLS = ["category_id", "category_name", "brand"]


def sku_ratings(slices: DataFrame, strength: float = PRIOR_STRENGTH, priors: DataFrame | None = None) -> DataFrame:
    """products_agg: histogram, count, modal metadata, raw mean and smoothed rating per SKU.

    Slices are shuffled once by sku. Each modal column is the value with the largest review
    count among the SKU's slices (NULL values skipped, smallest value on ties): a window sum
    per (sku, value) followed by ``min_by`` in the per-SKU aggregate, both reusing the one
    partitioning by sku.
    """
    t = slices.repartition("sku").withColumn("_t", _total())
    weights = [
        F.sum(F.when(F.col(c).isNotNull(), F.col("_t"))).over(Window.partitionBy("sku", c)).alias(f"_w_{c}")
        for c in MODE_COLS
    ]
    t = t.select("*", *weights)
    modes = [
        F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.struct(-F.col(f"_w_{c}"), F.col(c)))).alias(c)
        for c in MODE_COLS
    ]
    hist = t.groupBy("sku").agg(*[F.sum(c).cast("long").alias(c) for c in N_COLS], *modes)
    hist = hist.withColumn("reviews_count", _total().cast("long")).withColumn("_s", _weighted_sum())
    # One row per category (plus the global row). Callers that have the slices written pass
    # ``priors`` already size-checked for broadcast; otherwise adaptive execution decides.
    if priors is None:
        priors = star_priors(slices, strength)
    priors = priors.select(F.col("category_id").alias("_pcat"), F.col("prior_mean").alias("_m"))
    out = hist.join(priors, hist["category_id"].eqNullSafe(priors["_pcat"]), "left")
    return out.select(
        "sku", *N_COLS, "reviews_count", "category_id", "category_name", "brand",
        (F.col("_s") / F.col("reviews_count")).alias("rating_raw"),
        ((F.col("_s") + F.lit(strength) * F.col("_m")) / (F.col("reviews_count") + F.lit(strength)))
        .alias("rating_smoothed"),
    )


def smooth_sku_ratings(raw_reviews: DataFrame, strength: float = PRIOR_STRENGTH) -> DataFrame:
    return sku_ratings(rating_slices(raw_reviews), strength)


def smooth_from_written_slices(slices: DataFrame, strength: float = PRIOR_STRENGTH) -> DataFrame:
    """Smoothed ratings from a written slice table, with the priors broadcast after a size check.

    The slice table is small next to the reviews and already materialized, so counting the
    priors is cheap; the SKU histogram keeps its partitioning by sku through the lookup.
    """
    priors = broadcast_if_small(star_priors(slices, strength), 100_000)
    return sku_ratings(slices, strength, priors)


def largest_rating_adjustments(products_agg: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` SKUs whose smoothed rating moved furthest from the raw mean (a top-k report)."""
    adj = products_agg.select(
        "sku", "reviews_count", "rating_raw", "rating_smoothed",
        (F.col("rating_smoothed") - F.col("rating_raw")).alias("adjustment"))
    top = adj.orderBy(F.abs("adjustment").desc(), F.col("sku").asc()).limit(k)
    w = Window.orderBy(F.abs("adjustment").desc(), F.col("sku").asc())
    # The window runs over the k kept rows only.
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "sku", "reviews_count",
                      "rating_raw", "rating_smoothed", "adjustment")
