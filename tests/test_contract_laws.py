"""Laws and brute-force checks for jobs whose results SQL does not state directly."""

import datetime
import math
import re

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from starlens import jobs
from starlens.schemas import INPUT_SCHEMAS
from starlens.sources.tables import read_table

# Month names as printed in the shop's review dates.
MONTHS = ["січня", "лютого", "березня", "квітня", "травня", "червня", "липня", "серпня", "вересня", "жовтня",
          "листопада", "грудня"]


def py_date(text):
    if text is None:
        return None
    s = text.strip().lower()
    m = re.match(r"(\d{1,2})\s+(\D+)\s+(\d{4})", s)
    if not m or m.group(2).strip() not in MONTHS:
        return None
    try:
        return datetime.date(int(m.group(3)), MONTHS.index(m.group(2).strip()) + 1, int(m.group(1)))
    except ValueError:
        return None


def test_parse_review_dates_brute_force(spark, mid_dir):
    got = {r.date_text: r.review_date for r in jobs.parse_review_dates(spark, mid_dir).collect()}
    assert got and all(py_date(k) == v for k, v in got.items())


def test_load_page_snapshots_brute_force(spark, odd_dir):
    got = sorted((r.page_id, r.reason) for r in jobs.load_page_snapshots(spark, odd_dir).collect())
    p = read_table(spark, odd_dir, "page_snapshots").toPandas().sort_values(["page_id", "fetched_at", "batch_id"])
    seen, expected = set(), []
    for r in p.itertuples():
        if r.html is None or r.html.strip() == "":
            reason = "no_html"
        elif r.kind not in ("category", "product", "reviews"):
            reason = "bad_kind"
        elif r.kind in ("product", "reviews") and r.product_url is None:
            reason = "no_product_url"
        elif r.page_id in seen:
            reason = "repeated_page"
        else:
            reason = None
        seen.add(r.page_id)
        if reason:
            expected.append((r.page_id, reason))
    assert got == sorted(expected)


def test_final_score_laws_and_breakdown(spark, mid_dir):
    final = jobs.final_rating_scenarios(spark, mid_dir).toPandas()
    for s in ("soft", "balanced", "strict", "very_strict"):
        col = final[f"final_score__{s}"]
        assert ((col >= 1 - 1e-12) & (col <= final.base_score + 1e-12) & (final.base_score <= 5)).all()
    br = jobs.sku_penalty_breakdown(spark, mid_dir).toPandas()
    merged = br.merge(final, on="sku")
    for s in ("soft", "balanced", "strict", "very_strict"):
        part = merged[merged.scenario == s]
        assert np.allclose(part.final_score, part[f"final_score__{s}"])


def test_smoothing_laws(spark, mid_dir):
    agg = jobs.smooth_sku_ratings(spark, mid_dir).toPandas()
    assert (agg[[f"n_{k}" for k in range(1, 6)]].sum(axis=1) == agg.reviews_count).all()
    priors = jobs.category_star_priors(spark, mid_dir).toPandas()
    g = priors[priors.scope == "global"].prior_mean.iloc[0]
    cat = dict(zip(priors.category_id, priors.prior_mean))
    for r in agg.itertuples():
        m = g if pd.isna(r.category_id) else cat[r.category_id]
        lo, hi = min(r.rating_raw, m), max(r.rating_raw, m)
        assert lo - 1e-9 <= r.rating_smoothed <= hi + 1e-9
    feats = jobs.sku_sentiment_features(spark, mid_dir).toPandas()
    assert (feats.sent_pos + feats.sent_neu + feats.sent_neg == feats.reviews_count).all()


def test_approximate_bounds(spark, mid_dir):
    raw = jobs.raw_reviews(spark, mid_dir)
    exact = {(None if pd.isna(k) else k): v for k, v in
             raw.groupBy("category_id").agg(F.countDistinct("sku").alias("n")).toPandas().values}
    for r in jobs.approx_distinct_skus_per_category(spark, mid_dir).collect():
        e = exact[r.category_id]
        assert r.skus_estimate == e if e < 100 else abs(r.skus_estimate - e) <= 0.05 * e
    final = jobs.final_rating_scenarios(spark, mid_dir).toPandas()
    for r in jobs.approx_score_quantiles(spark, mid_dir).collect():
        vals = np.sort(final[final.category_id == r.category_id].final_score__balanced.to_numpy())
        assert r.skus == len(vals)
        tol = max(1, math.floor(0.01 * len(vals)))
        for p, v in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(p * len(vals))
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= tol
    reviews = read_table(spark, mid_dir, "product_reviews").toPandas()
    n = len(reviews)
    counts = reviews.product_id.value_counts()
    got = {r.product_id: r.reviews_estimate for r in jobs.heavy_hitter_products(spark, mid_dir).collect()}
    assert set(counts[counts >= 0.01 * n].index) <= set(got)
    assert all(counts[k] >= 0.009 * n and abs(counts[k] - v) <= 0.001 * n for k, v in got.items())


def test_page_coverage_status(spark, mid_dir):
    cov = jobs.page_fetch_coverage(spark, mid_dir).toPandas()
    blocked = set(jobs.quarantine_blocked_pages(spark, mid_dir).toPandas().product_url)
    assert (cov.kept_review_pages <= cov.review_pages).all()
    for r in cov.itertuples():
        expected = "blocked" if r.blocked_pages > 0 else ("no_product_page" if r.product_pages == 0 else "ok")
        assert r.status == expected
        if r.blocked_pages > 0:
            assert r.product_url in blocked


def test_page_ingest_laws(spark, mid_dir):
    from starlens.functions.urls import canonical_product_url
    from starlens.operators.pages import blocked_products
    from starlens.plans.ingest import ingest_pages
    pages = read_table(spark, mid_dir, "page_snapshots")
    reviews = read_table(spark, mid_dir, "product_reviews")
    res = ingest_pages(pages, read_table(spark, mid_dir, "shop_categories"),
                       read_table(spark, mid_dir, "catalog_products"), reviews)
    new = res.appended_reviews.toPandas()
    products = res.products.toPandas()
    top = reviews.agg(F.max("id")).first()[0]
    assert len(new) > 0 and new.id.is_unique and (new.id > top).all()
    assert set(new.product_id) <= set(products.id)
    assert products.url.is_unique and products.id.is_unique
    blocked = {r.product_url for r in blocked_products(pages).select(
        canonical_product_url(F.col("product_url")).alias("product_url")).collect()}
    urls_by_id = dict(zip(products.id, products.url))
    assert not any(urls_by_id[p] in blocked for p in new.product_id)
    cats = res.categories.toPandas()
    assert (cats[cats.url == "about:unknown"].name == "Unknown").all() and len(cats[cats.url == "about:unknown"]) == 1
