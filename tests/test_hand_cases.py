"""Small hand-worked cases for the extraction, cleaning, smoothing and scoring rules.

All rows here are made up for the tests.
"""

import datetime

import numpy as np
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F
from starlens.functions.labels import sentiment_by_lookup, sentiment_by_substring
from starlens.functions.urls import canonical_product_url, comments_url, product_link, source_product_id
from starlens.operators import pages as P
from starlens.operators import scoring, sentiment, smoothing
from starlens.operators.dataset import effective_text
from starlens.functions.text import clip_rating


def one(spark, **cols):
    return spark.createDataFrame([Row(**cols)])


def test_canonical_urls(spark):
    df = one(spark, u="https://shop.test/a/p12?x=1")
    r = df.select(canonical_product_url("u").alias("p"), comments_url("u").alias("c"),
                  source_product_id(canonical_product_url("u")).alias("i")).first()
    assert (r.p, r.c, r.i) == ("https://shop.test/a/p12/", "https://shop.test/a/p12/comments/", "12")


def test_product_links(spark):
    df = spark.createDataFrame([("/a/p12/?x=1",), ("/a/p12",), ("/a/p12/comments/",), (" /a/p3/",), ("",), (None,)], "h string")
    got = [r.u for r in df.select(product_link(F.col("h"), "https://b").alias("u")).collect()]
    assert got == ["https://b/a/p12/", None, None, "/a/p3/", None, None]


def test_limit_review_pages(spark):
    rows = [(i + 1, 1, "reviews", "u", url, i + 1) for i, url in enumerate(["a", "b", "a", "c"])]
    df = spark.createDataFrame(rows, "page_id long, batch_id long, kind string, product_url string, page_url string, page_seq int")
    kept = sorted(r.page_url for r in P.limit_review_pages(df).collect())
    assert kept == ["a", "b"]


def _page(spark, html, kind="product", url="https://s/x/p1/"):
    return spark.createDataFrame([(1, 1, kind, url, url, 0, None, datetime.datetime(2025, 1, 1), html)],
                                 "page_id long, batch_id long, kind string, product_url string, page_url string, "
                                 "page_seq int, category_id long, fetched_at timestamp_ntz, html string")


def test_specs_dl_overrides_table(spark):
    html = "<table><tr><td>Brand</td><td>X</td></tr></table><dl><dt>Brand</dt><dd>Y</dd></dl>"
    r = P.extract_product_specs(_page(spark, html)).first()
    assert r.specs == {"Brand": "Y"}


def test_identity_first_item_mpn(spark):
    html = ('<h1>Acme One</h1><script type="application/ld+json">[{"@type":"Product","mpn":"M1"},'
            '{"@type":"Product","sku":"S2"}]</script>')
    r = P.resolve_product_identity(_page(spark, html)).first()
    assert r.sku == "M1"


def test_identity_title_fallback(spark):
    r = P.resolve_product_identity(_page(spark, "<h1>Acme One</h1>")).first()
    assert (r.brand, r.sku, r.title) == ("Acme", None, "Acme One")


def test_identity_numeric_zero_sku_is_null(spark):
    html = '<h1>T</h1><script type="application/ld+json">{"@type":"Product","sku":0,"mpn":"M"}</script>'
    r = P.resolve_product_identity(_page(spark, html)).first()
    items = P.extract_jsonld_products(_page(spark, html)).first()
    assert r.sku == "M" and items.sku == "0"


def test_review_fields(spark):
    chunk = "Колір: Black\nДобре\n5 травня 2024\nПереваги:\nЕкран\nНедоліки:\nЦіна"
    df = one(spark, c=chunk).select(P.review_fields(F.col("c")).alias("r")).select("r.*")
    r = df.first()
    assert (r.text, r.date_text, r.pros, r.cons) == ("Добре", "5 травня 2024", "Екран", "Ціна")
    r2 = one(spark, c="5 травня 2024\nДобре").select(P.review_fields(F.col("c")).alias("r")).select("r.*").first()
    assert r2.text == "5 травня 2024"


def test_star_widths(spark):
    styles = ["width: calc(100% - 2px)", "width: 90%", "width:70%", "width: 50%", "width: 0%", None, "max-width:100%;", "WIDTH: 80PX"]
    df = spark.createDataFrame([(s,) for s in styles], "s string")
    got = [r.v for r in df.select(P.rating_from_style(F.col("s")).alias("v")).collect()]
    assert got == [5, 4, 4, 2, 1, None, 5, 4]


def test_align_ratings_shift(spark):
    html = ("<div><rz-comment-rating><div data-testid='stars-rating' style='width:20%'></div></rz-comment-rating>"
            "<p>Відгук від покупця.</p><p>Відповісти</p></div>"
            "<div><rz-comment-rating><div data-testid='stars-rating' style='width:100%'></div></rz-comment-rating>"
            "<p>Відгук від покупця.</p><p>A</p></div>"
            "<div><rz-comment-rating><div data-testid='stars-rating' style='width:60%'></div></rz-comment-rating>"
            "<p>Відгук від покупця.</p><p>B</p></div>")
    rows = P.align_ratings(_page(spark, html, kind="reviews")).orderBy("kept_pos").collect()
    assert [(r.text, r.rating) for r in rows] == [("A", 1), ("B", 5)]


def test_clean_ratings(spark):
    df = spark.createDataFrame([(0,), (9,), (3,), (None,)], "r int")
    assert [x.v for x in df.select(clip_rating("r").alias("v")).collect()] == [1, 5, 3, None]


def test_effective_text(spark):
    r = spark.createDataFrame([(None, "a", "b")], "t string, p string, c string").select(effective_text(F.col("t"), F.col("p"), F.col("c")).alias("e")).first()
    assert r.e == "Pros: a\nCons: b"


def test_label_styles(spark):
    df = spark.createDataFrame([("Negative",), ("LABEL_0",), ("NEGATIVE",)], "l string")
    sub = [r.v for r in df.select(sentiment_by_substring(F.col("l")).alias("v")).collect()]
    look = [r.v for r in df.select(sentiment_by_lookup(F.col("l")).alias("v")).collect()]
    # Model outputs name classes all in lower or all in upper case; other spellings are other labels.
    assert sub == ["neg", "neu", "neg"] and look == ["Negative", "neg", "neg"]


def test_relevance_length_boundary(spark):
    base = "доставка "
    t149 = (base * 20)[:149]
    t150 = (base * 20)[:150]
    df = spark.createDataFrame([(t149,), (t150,)], "t string")
    got = [r.v for r in df.select((~sentiment.is_logistics(F.col("t"))).alias("v")).collect()]
    assert got == [False, True]


def test_mismatch_rule(spark):
    raw = spark.createDataFrame([(1, "s", 4, "x"), (2, "s", 3, "x"), (3, "s", 2, "x"), (4, "s", 1, "x")],
                                "review_id long, sku string, rating int, text string")
    labels = {1: "negative", 2: "negative", 3: "positive", 4: "neutral"}
    outputs = spark.createDataFrame(
        [(k, "m", [(v, 0.9)], False, datetime.datetime(2025, 1, 1)) for k, v in labels.items()],
        "review_id long, model string, scores array<struct<label:string,score:double>>, is_logits boolean, scored_at timestamp_ntz")
    got = {r.review_id: r.mismatch for r in sentiment.classify_reviews(raw, outputs, "m").collect()}
    assert got == {1: True, 2: False, 3: True, 4: False}


def _raw(spark, rows):
    return spark.createDataFrame(rows, "sku string, category_id long, category_name string, brand string, rating int")


def test_mode_prefers_smallest_and_keeps_empty(spark):
    raw = _raw(spark, [("s1", 1, "c", "B", 5), ("s1", 1, "c", "A", 5), ("s2", 1, "c", "", 5), ("s2", 1, "c", "A", 5)])
    got = {r.sku: r.brand for r in smoothing.smooth_sku_ratings(raw).collect()}
    assert got == {"s1": "A", "s2": ""}


def test_smoothing_example(spark):
    rows = [("A", 1, "c", "b", r) for r in (5, 5, 1)] + [("B", 1, "c", "b", r) for r in (4, 4, 5, 3, 5)] + \
           [("C", None, None, "b", r) for r in (2, 2)]
    got = {r.sku: round(r.rating_smoothed, 6) for r in smoothing.smooth_sku_ratings(_raw(spark, rows)).collect()}
    assert got == {"A": 3.956522, "B": 4.04, "C": 3.454545}


def test_penalty_example(spark):
    agg = spark.createDataFrame([("s", "b", 1, "c", 20, 4.0, 4.0)],
                                "sku string, brand string, category_id long, category_name string, reviews_count long, "
                                "rating_raw double, rating_smoothed double")
    feats = spark.createDataFrame([("s", 0.25, 0.1, 0.8)],
                                  "sku string, sent_neg_share double, mismatch_share double, relevant_share double")
    got = {r.scenario: r.penalty for r in scoring.sku_penalty_breakdown(agg, feats).collect()}
    assert got == pytest.approx({"soft": 0.0945, "balanced": 0.150056, "strict": 0.1681875, "very_strict": 0.151414},
                                abs=1e-6)


def test_sku_without_features_keeps_base(spark):
    agg = spark.createDataFrame([("s", "b", 1, "c", 3, 4.2, 4.1)],
                                "sku string, brand string, category_id long, category_name string, reviews_count long, "
                                "rating_raw double, rating_smoothed double")
    feats = spark.createDataFrame([], "sku string, sent_neg_share double, mismatch_share double, relevant_share double")
    r = scoring.final_rating_scenarios(agg, feats).first()
    assert r.final_score__soft == r.final_score__very_strict == r.base_score == 4.1


def test_near_duplicates_with_many_identical_copies(spark):
    # Made-up reviews: one text posted five times, a near copy of it and an unrelated text.
    from starlens.operators import analytics, approx
    words = [f"w{i}" for i in range(40)]
    base = " ".join(words)
    near = " ".join(words[:39] + ["changed"])
    rows = [(i, 7, base if i % 2 == 0 else base.upper()) for i in range(1, 6)]
    rows += [(10, 7, near), (11, 7, " ".join(f"z{i}" for i in range(40))), (12, 8, base)]
    reviews = spark.createDataFrame(rows, "id long, product_id long, text string")
    exact = sorted((r.id_a, r.id_b) for r in analytics.near_duplicate_reviews(reviews, threshold=0.9).collect())
    assert exact == [(i, 10) for i in range(1, 6)]
    sims = {round(r.similarity, 6) for r in analytics.near_duplicate_reviews(reviews, threshold=0.9).collect()}
    assert sims == {round(37 / 39, 6)}
    mh = sorted((r.id_a, r.id_b) for r in approx.near_duplicate_reviews_minhash(reviews, threshold=0.9).collect())
    assert set(mh) <= set(exact)


def test_compare_scorers_runs_each_model(spark):
    # Made-up review texts for the test.
    from starlens.operators.models import compare_scorers

    class WordClassifier:
        labels, is_logits = ["negative", "neutral", "positive"], False

        def predict(self, texts):
            return np.array([["Жахливий" in t, "Звичайний" in t, "Чудовий" in t] for t in texts], dtype=float)

    sample = spark.createDataFrame([(1, "Чудовий товар, рекомендую"), (2, "Жахливий, брак"), (3, "Звичайний")],
                                   "review_id long, text string")
    out = {r.model: r for r in compare_scorers(sample, {"words": WordClassifier}).collect()}
    r = out["words"]
    assert r.n == 3 and r.sec > 0
    assert (r.share_neg, r.share_neu, r.share_pos) == pytest.approx((1 / 3, 1 / 3, 1 / 3))
