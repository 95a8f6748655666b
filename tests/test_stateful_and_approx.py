"""Restartable streams and runs, and the approximate or searched results checked by brute force."""

import itertools
import os
import random
import tempfile

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starlens import jobs
from starlens.operators import approx, analytics, sentiment
from starlens.plans.refresh import rating_refresh_run
from starlens.sources.tables import read_table
from tests.compare import assert_same_rows


def _split_feed(tables_dir: str, out: str) -> list[str]:
    """One Parquet file per fetch batch, as a feed folder would receive them."""
    t = pq.read_table(os.path.join(tables_dir, "review_feed.parquet"))
    df = t.to_pandas()
    paths = []
    for b in sorted(df["batch_id"].unique()):
        p = os.path.join(out, f"feed-{int(b):06d}.parquet")
        pq.write_table(pa.Table.from_pandas(df[df["batch_id"] == b], schema=t.schema, preserve_index=False), p)
        paths.append(p)
    return paths


def test_refresh_run_resumes(spark, small_dir):
    base = tempfile.mkdtemp(prefix="refresh-")
    full = rating_refresh_run(spark, small_dir, run_dir=os.path.join(base, "full")).toPandas()
    part_dir = os.path.join(base, "part")
    rating_refresh_run(spark, small_dir, run_dir=part_dir, stop_after="features")
    marker = os.path.join(part_dir, "raw_reviews", "_SUCCESS")
    before = os.stat(marker).st_mtime_ns
    resumed = rating_refresh_run(spark, small_dir, run_dir=part_dir).toPandas()
    assert os.stat(marker).st_mtime_ns == before
    assert_same_rows(full, resumed)
    assert os.path.isdir(os.path.join(part_dir, "reports_csv", "final_score_scenarios_summary"))


def _pairs_brute(reviews: pd.DataFrame, threshold: float) -> set:
    out = set()
    docs = []
    for r in reviews.itertuples():
        if r.text is None:
            continue
        words = r.text.lower().split()
        if len(words) < 30:
            continue
        sh = {" ".join(words[i:i + 3]) for i in range(len(words) - 2)}
        docs.append((r.id, r.product_id, sh, " ".join(words)))
    by_product = {}
    for d in docs:
        by_product.setdefault(d[1], []).append(d)
    for group in by_product.values():
        for a, b in itertools.combinations(sorted(group), 2):
            j = len(a[2] & b[2]) / len(a[2] | b[2])
            if j >= threshold and a[3] != b[3]:
                out.add((a[0], b[0], round(j, 6)))
    return out


def test_near_duplicates_match_brute_force(spark, mid_dir):
    reviews = read_table(spark, mid_dir, "product_reviews")
    expected = _pairs_brute(reviews.select("id", "product_id", "text").toPandas(), 0.9)
    got = {(r.id_a, r.id_b, round(r.similarity, 6)) for r in analytics.near_duplicate_reviews(reviews).collect()}
    assert got == expected
    approx_got = {(r.id_a, r.id_b): r.similarity for r in approx.near_duplicate_reviews_minhash(reviews).collect()}
    exact = {(a, b): j for a, b, j in _pairs_brute(reviews.select("id", "product_id", "text").toPandas(), 0.8)}
    high = [k for k, j in exact.items() if j >= 0.95]
    assert sum(k in approx_got for k in high) >= 0.9 * len(high)
    assert all(k in exact and abs(exact[k] - s) <= 0.05 for k, s in approx_got.items())


def test_sample_is_exact_and_partition_independent(spark, mid_dir):
    raw = jobs.raw_reviews(spark, mid_dir)
    a = {r.review_id for r in sentiment.sample_reviews(raw.repartition(3), n=500).collect()}
    b = {r.review_id for r in sentiment.sample_reviews(raw.repartition(11), n=500).collect()}
    assert a == b and len(a) == 500
    eligible = raw.where(F.length(F.trim("text")) > 0).count()
    assert sentiment.sample_reviews(raw, n=10 ** 7).count() == eligible


def _sessions_brute(pages: pd.DataFrame) -> pd.DataFrame:
    rows = []
    for url, g in pages.dropna(subset=["product_url"]).groupby("product_url"):
        g = g.sort_values("fetched_at")
        start = prev = None
        n = rv = 0
        for t, kind in zip(g["fetched_at"], g["kind"]):
            if prev is not None and (t - prev) > pd.Timedelta(minutes=30):
                rows.append((url, start, prev, n, rv))
                start, n, rv = None, 0, 0
            start = t if start is None else start
            prev = t
            n += 1
            rv += kind == "reviews"
        rows.append((url, start, prev, n, rv))
    return pd.DataFrame(rows, columns=["product_url", "session_start", "session_end", "pages", "review_pages"])


def test_dirichlet_fit_is_a_maximum(spark, mid_dir):
    agg = jobs.smooth_sku_ratings(spark, mid_dir)
    fits = approx.fit_dirichlet_prior(agg).toPandas()
    hist = agg.toPandas()
    assert len(fits) > 0
    for row in fits.itertuples():
        if pd.isna(row.strength):
            continue
        h = hist[(hist.category_id == row.category_id) & (hist.reviews_count >= 2)]
        counts = h[[f"n_{k}" for k in range(1, 6)]].to_numpy(dtype=float)
        alpha = np.array([row.alpha_1, row.alpha_2, row.alpha_3, row.alpha_4, row.alpha_5])
        from math import lgamma

        def ll(a):
            a0 = a.sum()
            return sum(lgamma(a0) - lgamma(c.sum() + a0) + sum(lgamma(ci + ai) - lgamma(ai) for ci, ai in zip(c, a))
                       for c in counts)
        best = ll(alpha)
        for k in range(5):
            for f in (0.99, 1.01):
                b = alpha.copy()
                b[k] *= f
                assert ll(b) <= best + 1e-9
        assert ll(alpha * 1.01) <= best + 1e-9 and ll(alpha * 0.99) <= best + 1e-9


def test_lag_quantiles_are_exact_ranks(spark, mid_dir):
    got = jobs.approx_review_lag_quantiles(spark, mid_dir).toPandas()
    r = read_table(spark, mid_dir, "product_reviews").toPandas()
    p = read_table(spark, mid_dir, "catalog_products").select("id", "category_id").toPandas()
    m = r.dropna(subset=["review_date"]).merge(p, left_on="product_id", right_on="id")
    m["lag"] = (pd.to_datetime(m["ingested_at"]).dt.normalize() - pd.to_datetime(m["review_date"])).dt.days
    for row in got.itertuples():
        g = m[m.category_id.isna()] if pd.isna(row.category_id) else m[m.category_id == row.category_id]
        lags = np.sort(g["lag"].to_numpy())
        assert row.reviews == len(lags)
        assert row.p50 == lags[int(np.ceil(0.5 * len(lags))) - 1]
        assert row.p90 == lags[int(np.ceil(0.9 * len(lags))) - 1]


def test_trained_classifier_quality(spark):
    from starlens.operators.models import train_sentiment_classifier
    big = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    raw = jobs.raw_reviews(spark, big)
    scored, balanced = train_sentiment_classifier(raw, read_table(spark, big, "sentiment_labels"))
    assert balanced >= 0.45
    rows = scored.toPandas()
    assert len(rows) == raw.count() and rows.review_id.is_unique
    assert set(rows.sentiment) <= {"neg", "neu", "pos"} and rows.confidence.between(0, 1).all()


def test_similar_sets_share_a_key_and_common_phrases_do_not(spark):
    rng = random.Random(5)
    phrase = [rng.getrandbits(62) for _ in range(12)]
    sets = []
    for size in (1, 2, 5, 9, 10, 19, 28, 40, 95, 300):
        for _ in range(6):
            base = (phrase if size > 25 else []) + [rng.getrandbits(62) for _ in range(size)]
            sets.append(base)
            for edits in (1, max(1, size // 20), max(1, size // 10)):
                sets += [base[edits:], base[edits:] + [rng.getrandbits(62) for _ in range(edits)]]
    frame = spark.createDataFrame([(i, s) for i, s in enumerate(sets) if s], "id int, h array<long>")
    for threshold in (0.5, 0.9):
        keyed = analytics.with_part_keys(frame, threshold).groupBy("id").agg(F.collect_set("key").alias("keys"))
        keys = {r.id: set(r.keys) for r in keyed.collect()}
        similar = other = met = 0
        for a, b in itertools.combinations(keys, 2):
            x, y = set(sets[a]), set(sets[b])
            jaccard = len(x & y) / len(x | y)
            if jaccard >= threshold:
                similar += 1
                assert keys[a] & keys[b]
            elif 0 < jaccard < 0.4:
                other, met = other + 1, met + bool(keys[a] & keys[b])
        assert similar > 50 and (threshold < 0.9 or met < other / 20)
