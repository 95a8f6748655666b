"""Sentiment labels, review rules, per-SKU sentiment features and model evaluation."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starlens.functions.labels import probabilities, sentiment_by_lookup, sentiment_by_substring, top_label
from starlens.functions.text import contains_any, is_blank, strip_ws
from starlens.session import broadcast_if_small

DEFAULT_MODEL = "tri-sent-small"
# Text markers of delivery, payment, service and warranty complaints (not product quality).
LOGISTICS_MARKERS = [
    "доставка", "нова пошта", "кур'єр", "упаковк", "сервіс", "менеджер",
    "оплата", "кредит", "розстрочк", "повернен", "гаранті", "обмін",
]
SHORT_TEXT_CHARS = 150

_LOGISTICS_SQL = " OR ".join(f"contains(lower(r.text), '{m.replace(chr(39), chr(39) * 2)}')" for m in LOGISTICS_MARKERS)

# DuckDB reference query for the classified reviews of model 'tri-sent-small' over the view
# raw_reviews: softmax when given logits, first label on ties, latest output per review.
CLASSIFY_REVIEWS_SQL = """
WITH mo AS (SELECT DISTINCT review_id, scores, is_logits, scored_at FROM model_outputs WHERE model = 'tri-sent-small'),
p AS (
  SELECT review_id, scored_at,
    CASE WHEN is_logits THEN list_transform(scores, lambda x: {'label': x.label,
            'score': exp(x.score - list_max(list_transform(scores, lambda y: y.score)))
                     / list_sum(list_transform(scores, lambda y: exp(y.score - list_max(list_transform(scores, lambda z: z.score)))))})
         ELSE scores END AS probs
  FROM mo),
t AS (SELECT review_id, scored_at,
        list_filter(probs, lambda x: x.score = list_max(list_transform(probs, lambda y: y.score)))[1] AS top FROM p),
best AS (SELECT review_id, max({'s': scored_at, 'p': top.score, 'l': top.label}) AS b FROM t GROUP BY review_id),
c AS (
  SELECT r.review_id, r.sku, r.rating, r.text, b.b.l AS sent_label_raw, b.b.p AS sent_score,
    CASE WHEN contains(lower(coalesce(b.b.l, '')), 'neg') THEN 'neg'
         WHEN contains(lower(coalesce(b.b.l, '')), 'neu') THEN 'neu'
         WHEN contains(lower(coalesce(b.b.l, '')), 'pos') THEN 'pos' ELSE 'neu' END AS sentiment,
    NOT ((""" + _LOGISTICS_SQL + """) AND length(r.text) < 150) AS relevant_quality
  FROM raw_reviews r JOIN best b ON b.review_id = r.review_id
)
SELECT *, (sentiment = 'neg' AND rating >= 4) OR (sentiment = 'pos' AND rating <= 2) AS mismatch FROM c
"""

# DuckDB reference query for per-SKU sentiment features over the view classified_reviews.
SKU_SENTIMENT_FEATURES_SQL = """
SELECT sku, CAST(count(*) AS BIGINT) AS reviews_count,
  CAST(count(*) FILTER (WHERE sentiment = 'pos') AS BIGINT) AS sent_pos,
  CAST(count(*) FILTER (WHERE sentiment = 'neu') AS BIGINT) AS sent_neu,
  CAST(count(*) FILTER (WHERE sentiment = 'neg') AS BIGINT) AS sent_neg,
  avg(CAST(relevant_quality AS DOUBLE)) AS relevant_share, avg(CAST(mismatch AS DOUBLE)) AS mismatch_share,
  avg(sent_score) AS avg_sent_score,
  count(*) FILTER (WHERE sentiment = 'pos') / count(*) AS sent_pos_share,
  count(*) FILTER (WHERE sentiment = 'neg') / count(*) AS sent_neg_share
FROM classified_reviews GROUP BY sku
"""

# DuckDB reference query for annotator agreement over distinct non-NULL labels.
ANNOTATOR_AGREEMENT_SQL = """
WITH d AS (SELECT DISTINCT * FROM sentiment_labels WHERE label IS NOT NULL),
a AS (SELECT review_id, count(DISTINCT annotator_id) AS annotators FROM d GROUP BY review_id),
s AS (SELECT review_id, label, count(DISTINCT annotator_id) AS same_label FROM d GROUP BY review_id, label)
SELECT d.annotator_id, CAST(count(*) AS BIGINT) AS labels,
       CAST(count(*) FILTER (WHERE a.annotators >= 2) AS BIGINT) AS shared,
       CAST(count(*) FILTER (WHERE s.same_label >= 2) AS BIGINT) AS agreements,
       CASE WHEN count(*) FILTER (WHERE a.annotators >= 2) > 0
            THEN count(*) FILTER (WHERE s.same_label >= 2) / count(*) FILTER (WHERE a.annotators >= 2) END
         AS agreement_rate
FROM d JOIN a USING (review_id) JOIN s USING (review_id, label) GROUP BY d.annotator_id
"""

# DuckDB reference query for mismatches per category and star over the view classified_reviews
# (which must carry category_id).
MISMATCH_BY_CATEGORY_SQL = """
SELECT category_id, rating, CAST(count(*) AS BIGINT) AS reviews,
  CAST(count(*) FILTER (WHERE sentiment = 'neg') AS BIGINT) AS neg,
  CAST(count(*) FILTER (WHERE sentiment = 'neu') AS BIGINT) AS neu,
  CAST(count(*) FILTER (WHERE sentiment = 'pos') AS BIGINT) AS pos,
  CAST(count(*) FILTER (WHERE mismatch) AS BIGINT) AS mismatches,
  count(*) FILTER (WHERE mismatch) / count(*) AS mismatch_rate
FROM classified_reviews GROUP BY category_id, rating
"""


def is_logistics(text, markers: list[str] = LOGISTICS_MARKERS, min_len: int = SHORT_TEXT_CHARS):
    """Short text (under ``min_len`` characters) that mentions a logistics marker."""
    low = F.lower(F.coalesce(text, F.lit("")))
    return contains_any(low, markers) & (F.length(low) < min_len)


def latest_predictions(outputs: DataFrame, model: str | None = None) -> DataFrame:
    """One prediction per (review_id, model): the top label and its probability.

    Identical re-delivered rows collapse naturally; when outputs differ the latest scored_at
    wins (ties broken by probability, then label, so the choice is deterministic). The top
    label is computed row-locally first so the shuffle carries two small columns.
    """
    o = outputs if model is None else outputs.where(F.col("model") == model)
    top = top_label(probabilities(F.col("scores"), F.col("is_logits")))
    o = o.select("review_id", "model", "scored_at",
                 top["score"].alias("prob"), top["label"].alias("label"))
    keys = ["review_id"] if model is not None else ["review_id", "model"]
    best = F.max(F.struct("scored_at", "prob", "label")).alias("best")
    agg = o.groupBy(*keys).agg(best)
    cols = [F.col("best.label").alias("sent_label_raw"), F.col("best.prob").alias("sent_score")]
    if model is not None:
        return agg.select("review_id", F.lit(model).alias("model"), *cols)
    return agg.select("review_id", "model", *cols)


def classify_reviews(raw_reviews: DataFrame, outputs: DataFrame, model: str = DEFAULT_MODEL,
                     markers: list[str] = LOGISTICS_MARKERS, keep: tuple[str, ...] = ()) -> DataFrame:
    """Attach the model's top label, the three-way sentiment and the two review rules.

    Reviews without an output of ``model`` are left out. ``keep`` carries extra raw_reviews
    columns through (for example category_id).
    """
    preds = latest_predictions(outputs, model).drop("model")
    rows = raw_reviews.select("review_id", "sku", "rating", "text", *keep).join(preds, "review_id", "inner")
    sentiment = sentiment_by_substring(F.col("sent_label_raw"))
    rows = rows.withColumn("sentiment", sentiment)
    return rows.select(
        "review_id", "sku", "rating", "text", "sent_label_raw", "sent_score", "sentiment",
        (~is_logistics(F.col("text"), markers)).alias("relevant_quality"),
        (((F.col("sentiment") == "neg") & (F.col("rating") >= 4))
         | ((F.col("sentiment") == "pos") & (F.col("rating") <= 2))).alias("mismatch"),
        *keep,
    )


def sku_sentiment_features(classified: DataFrame) -> DataFrame:
    """Per SKU sentiment counts and shares; one partial-then-final aggregation."""
    agg = classified.groupBy("sku").agg(
        F.count(F.lit(1)).alias("reviews_count"),
        F.count_if(F.col("sentiment") == "pos").alias("sent_pos"),
        F.count_if(F.col("sentiment") == "neu").alias("sent_neu"),
        F.count_if(F.col("sentiment") == "neg").alias("sent_neg"),
        F.avg(F.col("relevant_quality").cast("double")).alias("relevant_share"),
        F.avg(F.col("mismatch").cast("double")).alias("mismatch_share"),
        F.avg("sent_score").alias("avg_sent_score"),
    )
    return agg.select(
        "sku", "reviews_count", "sent_pos", "sent_neu", "sent_neg", "relevant_share",
        "mismatch_share", "avg_sent_score",
        (F.col("sent_pos") / F.col("reviews_count")).alias("sent_pos_share"),
        (F.col("sent_neg") / F.col("reviews_count")).alias("sent_neg_share"),
    )


def mismatch_by_category(classified: DataFrame) -> DataFrame:
    """Per (category_id, rating) sentiment counts and the share of stars-vs-text conflicts."""
    agg = classified.groupBy("category_id", "rating").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(F.col("sentiment") == "neg").alias("neg"),
        F.count_if(F.col("sentiment") == "neu").alias("neu"),
        F.count_if(F.col("sentiment") == "pos").alias("pos"),
        F.count_if(F.col("mismatch")).alias("mismatches"),
    )
    return agg.withColumn("mismatch_rate", F.col("mismatches") / F.col("reviews"))


def sample_reviews(raw_reviews: DataFrame, n: int = 10000, seed: int = 42) -> DataFrame:
    """Exactly min(n, eligible) distinct non-blank reviews, uniform and partition-independent.

    The sample is the n eligible rows with the smallest seeded hashes of their review_id. Spark keeps
    only the n smallest of each task before it merges them.
    """
    chosen = (raw_reviews.where(~is_blank("text"))
              .withColumn("_h", F.xxhash64(F.lit(seed), F.col("review_id"))).orderBy("_h", "review_id").limit(n))
    return chosen.select("review_id", "sku", "rating", strip_ws(F.col("text")).alias("text"))


def compare_models(spark: SparkSession, sample: DataFrame, outputs: DataFrame,
                   models: list[str] | None = None) -> DataFrame:
    """Per model: reviews scored, mean confidence, label shares and seconds to score the sample.

    ``sample`` should already be materialized (written or persisted) so every model sees the
    same rows. Scoring here means resolving each sampled review's recorded output; each model
    is one timed aggregate action.
    """
    if models is None:
        models = sorted(r["model"] for r in outputs.select("model").distinct().collect())
    ids = broadcast_if_small(sample.select("review_id"))
    sampled = outputs.join(ids, "review_id", "left_semi")
    rows = []
    for m in models:
        t0 = time.perf_counter()
        scored = latest_predictions(sampled, m).withColumn("mapped", sentiment_by_lookup(F.col("sent_label_raw")))
        r = scored.agg(
            F.count(F.lit(1)).alias("n"),
            F.avg("sent_score").alias("avg_conf"),
            F.avg((F.col("mapped") == "neg").cast("double")).alias("share_neg"),
            F.avg((F.col("mapped") == "neu").cast("double")).alias("share_neu"),
            F.avg((F.col("mapped") == "pos").cast("double")).alias("share_pos"),
        ).collect()[0]
        sec = time.perf_counter() - t0
        rows.append((m, int(r["n"]), float(sec), r["avg_conf"], r["share_neg"], r["share_neu"], r["share_pos"]))
    schema = T.StructType([
        T.StructField("model", T.StringType()), T.StructField("n", T.LongType()),
        T.StructField("sec", T.DoubleType()), T.StructField("avg_conf", T.DoubleType()),
        T.StructField("share_neg", T.DoubleType()), T.StructField("share_neu", T.DoubleType()),
        T.StructField("share_pos", T.DoubleType()),
    ])
    return spark.createDataFrame(rows, schema).orderBy("sec")


def human_labels(labels: DataFrame) -> DataFrame:
    """Majority human label per review (non-NULL labels; reviews with a tied majority are skipped).

    An identical repeated row is one vote: a re-delivered label is not a second opinion.
    """
    counts = labels.where(F.col("label").isNotNull()).distinct().groupBy("review_id", "label").count()
    top = counts.groupBy("review_id").agg(F.max("count").alias("top"))
    winners = counts.join(top, "review_id").where(F.col("count") == F.col("top"))
    return (winners.groupBy("review_id")
            .agg(F.count(F.lit(1)).alias("n_top"), F.min("label").alias("human"))
            .where(F.col("n_top") == 1).select("review_id", "human"))


def model_label_agreement(outputs: DataFrame, labels: DataFrame) -> DataFrame:
    """Confusion counts of each model's mapped top label against the human majority label."""
    preds = latest_predictions(outputs).select(
        "review_id", "model", sentiment_by_lookup(F.col("sent_label_raw"), any_case=True).alias("predicted"))
    return (preds.join(human_labels(labels), "review_id", "inner")
            .groupBy("model", "human", "predicted").agg(F.count(F.lit(1)).alias("reviews")))


def annotator_agreement(labels: DataFrame) -> DataFrame:
    """Per annotator: labelled rows, rows on reviews others also labelled, and agreements."""
    d = labels.where(F.col("label").isNotNull()).distinct()
    per_review = (d.select("review_id", "annotator_id").distinct()
                  .groupBy("review_id").agg(F.count(F.lit(1)).alias("annotators")))
    per_label = (d.select("review_id", "label", "annotator_id").distinct()
                 .groupBy("review_id", "label").agg(F.count(F.lit(1)).alias("same_label")))
    rows = d.join(per_review, "review_id").join(per_label, ["review_id", "label"])
    agg = rows.groupBy("annotator_id").agg(
        F.count(F.lit(1)).alias("labels"),
        F.count_if(F.col("annotators") >= 2).alias("shared"),
        F.count_if(F.col("same_label") >= 2).alias("agreements"),
    )
    return agg.withColumn(
        "agreement_rate",
        F.when(F.col("shared") > 0, F.col("agreements") / F.col("shared")))
