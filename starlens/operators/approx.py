"""Approximate and model-fitting summaries that stay cheap on very large review sets."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starlens.operators.analytics import distinct_texts, expand_to_reviews, shingled_reviews, verify_pairs
from starlens.session import ship_package

# DuckDB reference query (exact counts) for products with at least 1% of all reviews.
HEAVY_HITTER_PRODUCTS_SQL = """
SELECT product_id, CAST(count(*) AS BIGINT) AS reviews_estimate FROM product_reviews GROUP BY product_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM product_reviews)
"""


def distinct_skus_per_category(raw_reviews: DataFrame, lg_registers: int = 15) -> DataFrame:
    """Distinct SKUs per category from one HyperLogLog sketch each, in one pass.

    ``2**lg_registers`` registers give a standard error near 0.6%; small categories come out exact.
    """
    sketch = F.hll_sketch_agg("sku", lg_registers)
    return raw_reviews.groupBy("category_id").agg(
        F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("long").alias("skus_estimate"))


def review_lag_quantiles(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Median and 90th percentile of days from review date to ingest, per category.

    Lags are whole days, so (category, lag) counts are small; quantiles come from a running
    count over each category's lag histogram and are exact ranks ceil(p·n).
    """
    lag = F.datediff(F.to_date("ingested_at"), F.col("review_date"))
    per_product = (reviews.where(F.col("review_date").isNotNull())
                   .groupBy("product_id", lag.alias("lag")).agg(F.count(F.lit(1)).alias("c")))
    p = products.select(F.col("id").alias("product_id"), "category_id")
    hist = per_product.join(p, "product_id").groupBy("category_id", "lag").agg(F.sum("c").alias("c"))
    w = Window.partitionBy("category_id").orderBy("lag").rowsBetween(Window.unboundedPreceding, 0)
    cum = hist.withColumn("cum", F.sum("c").over(w)).withColumn(
        "n", F.sum("c").over(Window.partitionBy("category_id")))
    return cum.groupBy("category_id").agg(
        F.first("n").cast("long").alias("reviews"),
        F.min(F.when(F.col("cum") >= F.ceil(F.col("n") * 0.5), F.col("lag"))).cast("long").alias("p50"),
        F.min(F.when(F.col("cum") >= F.ceil(F.col("n") * 0.9), F.col("lag"))).cast("long").alias("p90"))


def heavy_hitter_products(reviews: DataFrame, share: float = 0.01) -> DataFrame:
    """Products with at least ``share`` of all reviews, from one bounded sketch in one pass.

    At most ``1 / share`` products can qualify. The sketch follows 100,000 candidates, so counts are
    exact up to that many products and off by a few hundred-thousandths of all reviews beyond.
    """
    top = F.expr(f"approx_top_k(product_id, {int(1.1 / share) + 1}, 100000)")
    found = reviews.agg(top.alias("top"), F.count(F.lit(1)).alias("total"))
    return (found.select("total", F.explode("top").alias("t"))
            .where(F.col("t.count") >= F.lit(share) * F.col("total"))
            .select(F.col("t.item").alias("product_id"), F.col("t.count").alias("reviews_estimate")))


def near_duplicate_reviews_minhash(reviews: DataFrame, threshold: float = 0.9, bands: int = 5,
                                   rows: int = 5, min_words: int = 30, seed: int = 7) -> DataFrame:
    """Near-duplicate review pairs per product by MinHash banding, verified exactly.

    Each distinct text of a product gets ``bands × rows`` MinHash values (JVM-side array
    expressions); texts of the same product sharing any band signature become candidates,
    candidates keep their exact Jaccard, and matches expand to their reviews. A pair at
    similarity s is missed with probability (1 − s^rows)^bands: one in 1,700 at 0.95.
    """
    s, members = distinct_texts(shingled_reviews(reviews, min_words))
    k = bands * rows
    mins = F.transform(F.sequence(F.lit(0), F.lit(k - 1)),
                       lambda i: F.array_min(F.transform("h", lambda x: F.xxhash64(F.lit(seed), i, x))))
    sig = s.select("id", "product_id", mins.alias("mh"))
    band_keys = F.transform(F.sequence(F.lit(0), F.lit(bands - 1)),
                            lambda b: F.xxhash64(b, F.slice("mh", b * rows + 1, rows)))
    buckets = sig.select("id", "product_id", F.posexplode(band_keys).alias("band", "bk"))
    left = buckets.select(F.col("id").alias("id_a"), "product_id", "band", "bk")
    right = buckets.select(F.col("id").alias("id_b"), "product_id", "band", "bk")
    cand = (left.join(right, ["product_id", "band", "bk"]).where(F.col("id_a") < F.col("id_b"))
            .select("id_a", "id_b", "product_id").distinct())
    return expand_to_reviews(verify_pairs(cand, s, threshold), members)


# ---------------------------------------------------------------- Dirichlet prior fit

def _digamma(x: np.ndarray) -> np.ndarray:
    x = np.asarray(x, dtype=float).copy()
    out = np.zeros_like(x)
    while True:
        small = x < 6.0
        if not small.any():
            break
        out[small] -= 1.0 / x[small]
        x[small] += 1.0
    inv = 1.0 / x
    inv2 = inv * inv
    out += np.log(x) - 0.5 * inv - inv2 * (1 / 12 - inv2 * (1 / 120 - inv2 * (1 / 252 - inv2 * (1 / 240 - inv2 / 132))))
    return out


def _trigamma(x: np.ndarray) -> np.ndarray:
    x = np.asarray(x, dtype=float).copy()
    out = np.zeros_like(x)
    while True:
        small = x < 6.0
        if not small.any():
            break
        out[small] += 1.0 / (x[small] * x[small])
        x[small] += 1.0
    inv = 1.0 / x
    inv2 = inv * inv
    out += inv + 0.5 * inv2 + inv * inv2 * (1 / 6 - inv2 * (1 / 30 - inv2 * (1 / 42 - inv2 / 30)))
    return out


def _lgamma(x: np.ndarray) -> np.ndarray:
    return np.array([math.lgamma(v) for v in np.ravel(x)]).reshape(np.shape(x))


def _loglik(alpha: np.ndarray, vals: list[np.ndarray], cnts: list[np.ndarray], tv: np.ndarray, tc: np.ndarray) -> float:
    a0 = alpha.sum()
    ll = float((tc * (_lgamma(np.full(tv.shape, a0)) - _lgamma(tv + a0))).sum())
    for k in range(5):
        ll += float((cnts[k] * (_lgamma(vals[k] + alpha[k]) - math.lgamma(alpha[k]))).sum())
    return ll


def dirichlet_mle(vals: list[np.ndarray], cnts: list[np.ndarray], tv: np.ndarray, tc: np.ndarray,
                  max_iter: int = 500, cap: float = 1e7) -> np.ndarray | None:
    """Maximum-likelihood Dirichlet-multinomial weights from count-of-count histograms.

    ``vals[k]``/``cnts[k]``: the distinct values of n_k across SKUs and how many SKUs have each;
    ``tv``/``tc`` the same for the SKU totals. Newton steps with the diagonal-plus-rank-one
    Hessian, falling back to the fixed-point update when a step fails to improve. Returns
    None when the weights run off to infinity or zero (no finite maximizer).
    """
    n_sku = tc.sum()
    totals = np.array([(vals[k] * cnts[k]).sum() for k in range(5)], dtype=float)
    if n_sku == 0 or (totals == 0).any():
        return None
    p = totals / totals.sum()
    alpha = p * 5.0
    ll = _loglik(alpha, vals, cnts, tv, tc)
    for _ in range(max_iter):
        a0 = alpha.sum()
        g = np.array([(cnts[k] * (_digamma(vals[k] + alpha[k]) - _digamma(np.array([alpha[k]])))).sum()
                      for k in range(5)]) + (tc * (_digamma(np.array([a0])) - _digamma(tv + a0))).sum()
        q = np.array([(cnts[k] * (_trigamma(vals[k] + alpha[k]) - _trigamma(np.array([alpha[k]])))).sum()
                      for k in range(5)])
        z = (tc * (_trigamma(np.array([a0])) - _trigamma(tv + a0))).sum()
        b = (g / q).sum() / (1.0 / z + (1.0 / q).sum())
        step = (g - b) / q
        new = alpha - step
        ok = (new > 0).all()
        new_ll = _loglik(new, vals, cnts, tv, tc) if ok else -np.inf
        if not ok or new_ll < ll - 1e-12:
            num = np.array([(cnts[k] * (_digamma(vals[k] + alpha[k]) - _digamma(np.array([alpha[k]])))).sum()
                            for k in range(5)])
            den = (tc * (_digamma(tv + a0) - _digamma(np.array([a0])))).sum()
            new = alpha * num / den
            new_ll = _loglik(new, vals, cnts, tv, tc)
        change = np.max(np.abs(new - alpha) / alpha)
        alpha, ll = new, new_ll
        if alpha.sum() > cap or alpha.min() < 1e-8:
            return None
        if change < 1e-10:
            return alpha
    return alpha if alpha.sum() < cap / 10 else None


_FIT_SCHEMA = T.StructType([
    T.StructField("category_id", T.LongType()), T.StructField("skus", T.LongType()),
    *[T.StructField(f"alpha_{k}", T.DoubleType()) for k in range(1, 6)],
    T.StructField("strength", T.DoubleType()), T.StructField("prior_mean", T.DoubleType()),
])


def _fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
    cat = int(pdf["category_id"].iloc[0])
    vals, cnts = [], []
    for k in range(1, 6):
        part = pdf[pdf["part"] == k]
        vals.append(part["value"].to_numpy(dtype=float))
        cnts.append(part["skus"].to_numpy(dtype=float))
    tot = pdf[pdf["part"] == 0]
    tv, tc = tot["value"].to_numpy(dtype=float), tot["skus"].to_numpy(dtype=float)
    n_sku = int(tc.sum())
    stars = np.array([(vals[k] * cnts[k]).sum() for k in range(5)])
    pooled_mean = float((stars * np.arange(1, 6)).sum() / stars.sum()) if stars.sum() > 0 else None
    alpha = dirichlet_mle(vals, cnts, tv, tc)
    row = {"category_id": cat, "skus": n_sku}
    if alpha is None:
        row.update({f"alpha_{k}": None for k in range(1, 6)})
        row.update({"strength": None, "prior_mean": pooled_mean})
    else:
        row.update({f"alpha_{k}": float(alpha[k - 1]) for k in range(1, 6)})
        s = float(alpha.sum())
        row.update({"strength": s, "prior_mean": float((alpha * np.arange(1, 6)).sum() / s)})
    return pd.DataFrame([row], columns=[f.name for f in _FIT_SCHEMA.fields])


def fit_dirichlet_prior(products_agg: DataFrame, min_skus: int = 5, min_reviews: int = 2) -> DataFrame:
    """Per-category Dirichlet prior weights fitted by maximum likelihood to SKU star histograms.

    Uses SKUs with at least ``min_reviews`` reviews and a modal category; categories need
    ``min_skus`` such SKUs. Histograms are compressed in Spark to count-of-counts per
    (category, star, value), so each category's fit sees a table bounded by its largest count,
    however many SKUs it has.
    """
    h = products_agg.where(F.col("category_id").isNotNull() & (F.col("reviews_count") >= min_reviews))
    parts = F.array(F.struct(F.lit(0).alias("part"), F.col("reviews_count").alias("value")),
                    *[F.struct(F.lit(k).alias("part"), F.col(f"n_{k}").alias("value")) for k in range(1, 6)])
    cc = (h.select("category_id", F.inline(parts))
           .groupBy("category_id", "part", "value").agg(F.count(F.lit(1)).alias("skus")))
    enough = (h.groupBy("category_id").agg(F.count(F.lit(1)).alias("n"))
               .where(F.col("n") >= min_skus).select("category_id"))
    cc = cc.join(enough, "category_id", "left_semi")
    ship_package(products_agg.sparkSession)
    return cc.groupBy("category_id").applyInPandas(_fit_group, _FIT_SCHEMA)
