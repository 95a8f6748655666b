"""Scores of the saved sentiment classifier in the layout of recorded model outputs."""

import pytest
from pyspark.sql import functions as F

from starlens import jobs
from starlens.operators import models, sentiment
from starlens.sources.tables import read_table

NAMES = {"neg": "negative", "neu": "neutral", "pos": "positive"}


def test_unscored_reviews_get_the_trained_sentiment(spark, small_dir):
    trained = {r.review_id: r for r in jobs.train_sentiment_classifier(spark, small_dir).collect()}
    added = jobs.score_unscored_reviews(spark, small_dir)
    outputs = read_table(spark, small_dir, "model_outputs")
    scored = {r.review_id for r in outputs.where(F.col("model") == sentiment.DEFAULT_MODEL).collect()}
    rows = added.collect()
    assert rows and sorted(r.review_id for r in rows) == sorted(trained.keys() - scored)
    for r in rows:
        assert [s.label for s in r.scores] == list(NAMES.values())
        assert sum(s.score for s in r.scores) == pytest.approx(1, abs=1e-6)
        assert max(r.scores, key=lambda s: s.score).label == NAMES[trained[r.review_id].sentiment]
    known = [sentiment.DEFAULT_MODEL, models.TRAINED_MODEL]
    raw = jobs.raw_reviews(spark, small_dir)
    assert models.unscored_reviews(raw, outputs.unionByName(added), known).isEmpty()
    assert sentiment.classify_reviews(raw, added, models.TRAINED_MODEL).count() == len(rows)


def test_every_review_is_scored_up_to_the_token_limit(spark, small_dir):
    scored = jobs.score_sentiment_with_model(spark, small_dir)
    raw = jobs.raw_reviews(spark, small_dir)
    assert scored.count() == raw.count()
    model = jobs._saved_classifier(spark, small_dir, None)
    # Made-up texts: the second differs from the first only beyond the limit.
    texts = spark.createDataFrame([(1, "добре " * 5), (2, "добре " * 5 + "погано " * 9), (3, None)], "review_id long, text string")
    by_id = {r.review_id: r.scores for r in models.score_with_pipeline(texts, model, max_tokens=5).collect()}
    assert by_id[1] == by_id[2] and len(by_id[3]) == 3
