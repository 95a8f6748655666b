"""Final scores: sentiment penalties under fixed scenarios, their breakdown and summaries."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlens.functions.text import clip_unit
from starlens.operators.indexing import sorted_positions


@dataclass(frozen=True)
class Scenario:
    name: str
    lam: float      # overall weight of negative sentiment
    gamma: float    # curvature applied to the negative share
    beta: float     # boost per unit of stars-vs-text mismatch
    min_n: int      # reviews needed for full confidence


# The four penalty scenarios (name, λ, γ, β, reviews for full confidence).
SCENARIOS = [
    Scenario("soft", 0.40, 1.00, 0.50, 10),
    Scenario("balanced", 0.80, 1.20, 1.00, 10),
    Scenario("strict", 1.30, 1.50, 1.50, 10),
    Scenario("very_strict", 1.70, 1.80, 2.00, 15),
]

# DuckDB reference query for the final scores over the views products_agg and features.
FINAL_RATING_SCENARIOS_SQL = """
WITH f AS (
  SELECT sku, least(greatest(coalesce(sent_neg_share, 0.0), 0.0), 1.0) AS neg,
         least(greatest(coalesce(mismatch_share, 0.0), 0.0), 1.0) AS mis,
         least(greatest(coalesce(relevant_share, 0.0), 0.0), 1.0) AS rel
  FROM features
), m AS (
  SELECT a.*, least(greatest(a.rating_smoothed, 1.0), 5.0) AS base_score,
         coalesce(f.neg, 0.0) AS neg, coalesce(f.mis, 0.0) AS mis,
         CASE WHEN f.sku IS NULL THEN 1.0 ELSE f.rel END AS rel
  FROM products_agg a LEFT JOIN f ON f.sku = a.sku
)
SELECT sku, brand, category_id, category_name, reviews_count, rating_raw, rating_smoothed, base_score,
  least(greatest(base_score - 0.4 * pow(neg, 1.0) * (1 + 0.5 * mis) * (0.5 + 0.5 * rel) * least(1.0, reviews_count / 10.0), 1.0), 5.0) AS final_score__soft,
  least(greatest(base_score - 0.8 * pow(neg, 1.2) * (1 + 1.0 * mis) * (0.5 + 0.5 * rel) * least(1.0, reviews_count / 10.0), 1.0), 5.0) AS final_score__balanced,
  least(greatest(base_score - 1.3 * pow(neg, 1.5) * (1 + 1.5 * mis) * (0.5 + 0.5 * rel) * least(1.0, reviews_count / 10.0), 1.0), 5.0) AS final_score__strict,
  least(greatest(base_score - 1.7 * pow(neg, 1.8) * (1 + 2.0 * mis) * (0.5 + 0.5 * rel) * least(1.0, reviews_count / 15.0), 1.0), 5.0) AS final_score__very_strict
FROM m
"""

# DuckDB reference queries over the view final_scores.
CATEGORY_SUMMARY_SQL = """
SELECT category_id, category_name, CAST(count(*) AS BIGINT) AS skus, avg(base_score) AS avg_base,
       avg(final_score__balanced) AS avg_final_balanced
FROM final_scores WHERE category_id IS NOT NULL AND category_name IS NOT NULL GROUP BY 1, 2
"""

BRAND_SUMMARY_SQL = """
SELECT brand, CAST(count(*) AS BIGINT) AS skus, CAST(sum(reviews_count) AS BIGINT) AS reviews,
       avg(base_score) AS avg_base, avg(final_score__balanced) AS avg_final_balanced
FROM final_scores WHERE brand IS NOT NULL GROUP BY brand
"""

TOP_PRODUCTS_PER_CATEGORY_SQL = """
SELECT category_id, CAST(rank AS INTEGER) AS rank, sku, final_score__balanced, reviews_count
FROM (SELECT *, row_number() OVER (PARTITION BY category_id
                                   ORDER BY final_score__balanced DESC, reviews_count DESC, sku COLLATE "C") AS rank
      FROM final_scores WHERE category_id IS NOT NULL AND reviews_count >= 10)
WHERE rank <= 10
"""

CATEGORY_RANK_SHIFT_SQL = """
WITH r AS (
  SELECT category_id, sku,
    CAST(row_number() OVER (PARTITION BY category_id ORDER BY rating_raw DESC, sku COLLATE "C") AS INTEGER) AS raw_rank,
    CAST(row_number() OVER (PARTITION BY category_id ORDER BY final_score__balanced DESC, sku COLLATE "C") AS INTEGER)
      AS final_rank
  FROM final_scores WHERE category_id IS NOT NULL
)
SELECT *, raw_rank - final_rank AS shift FROM r WHERE abs(raw_rank - final_rank) >= 5
"""


FINAL_COLUMNS = ["sku", "brand", "category_id", "category_name", "reviews_count",
                 "rating_raw", "rating_smoothed", "base_score"]


def confidence(n: Column, s: Scenario) -> Column:
    return F.least(F.lit(1.0), F.coalesce(n, F.lit(0)).cast("double") / F.lit(float(max(1, s.min_n))))


def penalty(neg: Column, mis: Column, rel: Column, n: Column, s: Scenario) -> Column:
    """λ·neg^γ·(1+β·mis)·(0.5+0.5·rel)·min(1, n/max(1, min_n))."""
    return (F.lit(s.lam) * F.pow(neg, F.lit(s.gamma)) * (F.lit(1.0) + F.lit(s.beta) * mis)
            * (F.lit(0.5) + F.lit(0.5) * rel) * confidence(n, s))


def clip_score(col: Column) -> Column:
    return F.when(col.isNotNull(), F.least(F.greatest(col, F.lit(1.0)), F.lit(5.0)))


def merge_features(products_agg: DataFrame, features: DataFrame) -> DataFrame:
    """products_agg left-joined to sentiment features, with the fills and clips of the penalty.

    Feature rates that are NULL on an existing row become 0; SKUs with no feature row get
    neg 0, mismatch 0 and relevance 1. Both sides are keyed by sku.
    """
    f = features.select(
        F.col("sku").alias("_fsku"),
        clip_unit(F.coalesce(F.col("sent_neg_share"), F.lit(0.0))).alias("_neg"),
        clip_unit(F.coalesce(F.col("mismatch_share"), F.lit(0.0))).alias("_mis"),
        clip_unit(F.coalesce(F.col("relevant_share"), F.lit(0.0))).alias("_rel"),
    )
    m = products_agg.join(f, products_agg["sku"] == f["_fsku"], "left")
    matched = F.col("_fsku").isNotNull()
    return m.select(
        "sku", "brand", "category_id", "category_name", "reviews_count", "rating_raw", "rating_smoothed",
        clip_score(F.col("rating_smoothed")).alias("base_score"),
        F.when(matched, F.col("_neg")).otherwise(F.lit(0.0)).alias("share_neg"),
        F.when(matched, F.col("_mis")).otherwise(F.lit(0.0)).alias("mismatch_rate"),
        F.when(matched, F.col("_rel")).otherwise(F.lit(1.0)).alias("relevant_rate"),
    )


def final_rating_scenarios(products_agg: DataFrame, features: DataFrame,
                           scenarios: list[Scenario] = SCENARIOS) -> DataFrame:
    """One row per SKU: base score and ``final_score__<name>`` for every scenario (one select)."""
    m = merge_features(products_agg, features)
    finals = [
        clip_score(F.col("base_score") - penalty(F.col("share_neg"), F.col("mismatch_rate"),
                                                  F.col("relevant_rate"), F.col("reviews_count"), s))
        .alias(f"final_score__{s.name}")
        for s in scenarios
    ]
    return m.select(*FINAL_COLUMNS, *finals)


def sku_penalty_breakdown(products_agg: DataFrame, features: DataFrame,
                          scenarios: list[Scenario] = SCENARIOS) -> DataFrame:
    """Every factor of the penalty per (sku, scenario), unpivoted with an inline array."""
    m = merge_features(products_agg, features)
    per = []
    for s in scenarios:
        conf = confidence(F.col("reviews_count"), s)
        pen = penalty(F.col("share_neg"), F.col("mismatch_rate"), F.col("relevant_rate"), F.col("reviews_count"), s)
        per.append(F.struct(F.lit(s.name).alias("scenario"), conf.alias("confidence"), pen.alias("penalty")))
    x = m.select("sku", "share_neg", "mismatch_rate", "relevant_rate", "base_score",
                 F.inline(F.array(*per)))
    return x.select("sku", "scenario", "share_neg", "mismatch_rate", "relevant_rate", "confidence",
                    "penalty", "base_score",
                    clip_score(F.col("base_score") - F.col("penalty")).alias("final_score"))


def scenario_summary(final_scores: DataFrame, scenarios: list[Scenario] = SCENARIOS) -> DataFrame:
    """Per scenario: SKUs, mean base/final/delta and the shares of big drops and low finals."""
    per = [F.struct(F.lit(s.name).alias("scenario"), F.lit(i).alias("_order"),
                    F.col(f"final_score__{s.name}").alias("final"))
           for i, s in enumerate(scenarios)]
    long = final_scores.select("base_score", F.inline(F.array(*per)))
    long = long.withColumn("delta", F.col("final") - F.col("base_score"))
    agg = long.groupBy("scenario", "_order").agg(
        F.count(F.lit(1)).alias("skus"),
        F.avg("base_score").alias("avg_base"),
        F.avg("final").alias("avg_final"),
        F.avg("delta").alias("avg_delta"),
        F.avg((F.col("delta") < -0.3).cast("double")).alias("share_drop_gt_0.3"),
        F.avg((F.col("delta") < -0.7).cast("double")).alias("share_drop_gt_0.7"),
        F.avg((F.col("final") < 3.0).cast("double")).alias("share_final_lt_3"),
    )
    return agg.orderBy("_order").drop("_order")


def category_summary(final_scores: DataFrame) -> DataFrame:
    """Per (category_id, category_name): SKUs and mean base and balanced final score."""
    return (final_scores.where(F.col("category_id").isNotNull() & F.col("category_name").isNotNull())
            .groupBy("category_id", "category_name")
            .agg(F.count(F.lit(1)).alias("skus"), F.avg("base_score").alias("avg_base"),
                 F.avg("final_score__balanced").alias("avg_final_balanced")))


def brand_summary(final_scores: DataFrame) -> DataFrame:
    """Per modal brand: SKUs, their reviews, mean base and balanced final score."""
    return (final_scores.where(F.col("brand").isNotNull())
            .groupBy("brand")
            .agg(F.count(F.lit(1)).alias("skus"), F.sum("reviews_count").cast("long").alias("reviews"),
                 F.avg("base_score").alias("avg_base"),
                 F.avg("final_score__balanced").alias("avg_final_balanced")))


def top_products_per_category(final_scores: DataFrame, k: int = 10, min_reviews: int = 10,
                              buckets: int = 64) -> DataFrame:
    """The ``k`` best SKUs per category by balanced final score among SKUs with enough reviews.

    Two phases keep any one category from landing in a single task: the top ``k`` within each
    (category, hash bucket of sku), then the top ``k`` among those at most ``k × buckets``
    survivors per category. Ties go to more reviews, then the smaller sku.
    """
    order = [F.col("final_score__balanced").desc(), F.col("reviews_count").desc(), F.col("sku").asc()]
    rows = (final_scores.where(F.col("category_id").isNotNull() & (F.col("reviews_count") >= min_reviews))
            .withColumn("_b", F.pmod(F.xxhash64("sku"), F.lit(buckets))))
    first = (rows.withColumn("_r", F.row_number().over(Window.partitionBy("category_id", "_b").orderBy(*order)))
             .where(F.col("_r") <= k))
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("category_id").orderBy(*order)).cast("int"))
    return ranked.where(F.col("rank") <= k).select(
        "category_id", "rank", "sku", "final_score__balanced", "reviews_count")


def ranks_within_category(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """1-based rank of each row within its category in ``order`` (a total order).

    Rows get their position in the global (category_id, order) sort through range
    partitioning, so a very large category spreads over many tasks; a row's rank is its
    position minus its category's first position, plus one.
    """
    pos = sorted_positions(df, [F.col("category_id").asc(), *order], "_g")
    start = pos.groupBy("category_id").agg(F.min("_g").alias("_s"))
    return pos.join(start, "category_id").withColumn(name, (F.col("_g") - F.col("_s") + 1).cast("int")).drop("_g", "_s")


def category_rank_shift(final_scores: DataFrame, min_shift: int = 5) -> DataFrame:
    """SKUs whose in-category rank moves by ``min_shift`` or more from raw mean to balanced final."""
    base = (final_scores.where(F.col("category_id").isNotNull())
            .select("category_id", "sku", "rating_raw", "final_score__balanced"))
    raw = ranks_within_category(base.select("category_id", "sku", "rating_raw"),
                                [F.col("rating_raw").desc(), F.col("sku").asc()], "raw_rank")
    fin = ranks_within_category(base.select("category_id", "sku", "final_score__balanced"),
                                [F.col("final_score__balanced").desc(), F.col("sku").asc()], "final_rank")
    both = raw.select("category_id", "sku", "raw_rank").join(fin.select("category_id", "sku", "final_rank"),
                                                             ["category_id", "sku"])
    return (both.withColumn("shift", (F.col("raw_rank") - F.col("final_rank")).cast("int"))
            .where(F.abs("shift") >= min_shift)
            .select("category_id", "sku", "raw_rank", "final_rank", "shift"))


def score_quantiles(final_scores: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of balanced final scores per category.

    ``percentile_approx`` returns actual values with rank error at most 1/accuracy of the
    group size, inside the 1% bound.
    """
    return (final_scores.where(F.col("category_id").isNotNull())
            .groupBy("category_id")
            .agg(F.count(F.lit(1)).alias("skus"),
                 F.percentile_approx("final_score__balanced", 0.5, accuracy).alias("p50"),
                 F.percentile_approx("final_score__balanced", 0.9, accuracy).alias("p90")))


# Scores that a backtest compares, with their columns among the final scores.
BACKTEST_SCORES = {"rating_raw": "rating_raw", "rating_smoothed": "rating_smoothed",
                   **{s.name: f"final_score__{s.name}" for s in SCENARIOS}}

# DuckDB reference query over the views final_scores (of earlier reviews) and later_reviews.
BACKTEST_RATING_SCORES_SQL = "\nUNION ALL\n".join(f"""
SELECT '{name}' AS score, count(*) AS reviews, count(DISTINCT sku) AS skus, avg({column} - rating) AS bias,
       avg(abs({column} - rating)) AS mae, sqrt(avg(pow({column} - rating, 2))) AS rmse
FROM later_reviews JOIN final_scores USING (sku)""" for name, column in BACKTEST_SCORES.items())


def prediction_errors(final_scores: DataFrame, later_reviews: DataFrame) -> DataFrame:
    """How far each score of a SKU lies from the stars of its later reviews.

    Reviews are counted per SKU and star first, so only those counts meet the scores. Every score has a
    row; without predicted reviews its counts are 0 and its errors NULL.
    """
    counts = later_reviews.groupBy("sku", "rating").agg(F.count(F.lit(1)).alias("_n"))
    rows = counts.join(final_scores.select("sku", *BACKTEST_SCORES.values()), "sku")

    def totals(column: str) -> list[Column]:
        error = F.col(column) - F.col("rating")
        return [F.sum(F.col("_n") * e).alias(f"{kind}_{column}")
                for kind, e in (("sum", error), ("abs", F.abs(error)), ("square", error * error))]

    per_sku = rows.groupBy("sku").agg(F.sum("_n").alias("_n"), *[t for c in BACKTEST_SCORES.values() for t in totals(c)])
    summed = [F.sum(c).alias(c) for c in per_sku.columns if c not in ("sku", "_n")]
    total = per_sku.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("reviews"), F.count(F.lit(1)).alias("skus"), *summed)
    n = F.col("reviews")
    reports = [F.struct(F.lit(name).alias("score"), n.alias("reviews"), F.col("skus").alias("skus"),
                        F.try_divide(f"sum_{c}", n).alias("bias"), F.try_divide(f"abs_{c}", n).alias("mae"),
                        F.sqrt(F.try_divide(f"square_{c}", n)).alias("rmse")) for name, c in BACKTEST_SCORES.items()]
    return total.select(F.inline(F.array(*reports)))
