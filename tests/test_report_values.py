"""Reports recomputed row by row in Python."""

import math
from collections import Counter, defaultdict

import pytest

from starlens import jobs
from starlens.operators import pages as page_jobs
from starlens.sources.tables import read_table


def test_page_fetch_coverage_counts(spark, small_dir):
    pages = read_table(spark, small_dir, "page_snapshots").where("product_url IS NOT NULL")
    kept = {r.page_id for r in page_jobs.limit_review_pages(pages).select("page_id").collect()}
    blocked = {r.page_id for r in pages.where(page_jobs.is_blocked(pages.html)).collect()}
    expected = defaultdict(lambda: [0, 0, 0, 0])
    for page in pages.select("page_id", "product_url", "batch_id", "kind").collect():
        review = page.kind == "reviews"
        found = expected[page.product_url, page.batch_id]
        for i, counts in enumerate((page.kind == "product", review, review and page.page_id in kept,
                                    review and page.page_id in blocked)):
            found[i] += counts
    rows = jobs.page_fetch_coverage(spark, small_dir).collect()
    assert {(r.product_url, r.batch_id): [r.product_pages, r.review_pages, r.kept_review_pages, r.blocked_pages]
            for r in rows} == expected
    for r in rows:
        assert r.status == ("blocked" if r.blocked_pages else "ok" if r.product_pages else "no_product_page")


def _top(output):
    """Label and probability of a recorded output, worked out in Python."""
    values = [s.score for s in output.scores]
    if output.is_logits:
        powers = [math.exp(v - max(values)) for v in values]
        values = [p / sum(powers) for p in powers]
    best = max(range(len(values)), key=lambda i: values[i])
    return output.scores[best].label, values[best]


SENTIMENT = {"label_0": "neg", "label_1": "neu", "label_2": "pos", "negative": "neg", "neutral": "neu", "positive": "pos"}


def _latest_outputs(spark, tables):
    latest = {}
    for r in read_table(spark, tables, "model_outputs").collect():
        label, score = _top(r)
        found = (r.scored_at, score, label)
        latest[r.model, r.review_id] = max(found, latest.get((r.model, r.review_id), found))
    return latest


def test_compared_models_summarize_the_sampled_reviews(spark, small_dir):
    sampled = {r.review_id for r in jobs.sample_reviews(spark, small_dir).collect()}
    by_model = defaultdict(list)
    for (model, review), (_, score, label) in _latest_outputs(spark, small_dir).items():
        if review in sampled:
            by_model[model].append((SENTIMENT[label.lower()], score))
    rows = {r.model: r for r in jobs.compare_sentiment_models(spark, small_dir).collect()}
    assert rows.keys() == by_model.keys()
    for model, found in by_model.items():
        r = rows[model]
        assert r.n == len(found) and r.sec >= 0
        assert r.avg_conf == pytest.approx(sum(s for _, s in found) / len(found))
        for label in ("neg", "neu", "pos"):
            assert r[f"share_{label}"] == pytest.approx(sum(x == label for x, _ in found) / len(found))


def test_model_label_agreement_counts_majority_labels(spark, small_dir):
    votes = defaultdict(Counter)
    for r in read_table(spark, small_dir, "sentiment_labels").distinct().collect():
        if r.label is not None:
            votes[r.review_id][r.label] += 1
    human = {review: c.most_common(1)[0][0] for review, c in votes.items()
             if list(c.values()).count(max(c.values())) == 1}
    expected = Counter((model, human[review], SENTIMENT[label.lower()])
                       for (model, review), (_, _, label) in _latest_outputs(spark, small_dir).items() if review in human)
    got = {(r.model, r.human, r.predicted): r.reviews for r in jobs.model_label_agreement(spark, small_dir).collect()}
    assert got == expected
