"""Sentiment models: batched scoring with a pluggable classifier, and a classifier trained in Spark.

``score_sentiment`` runs any text classifier over review text inside ``mapInPandas``: the
model is loaded once per Python worker, texts go through in batches of ``batch_size`` cut at
``max_tokens`` tokens, and the result is one label-score list per review in the same layout
as recorded model outputs, so the classification job can use either.
"""

from __future__ import annotations

from typing import Callable, Iterator, Protocol

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, NGram, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starlens.functions.text import WS_CLASS
from starlens.operators.sentiment import human_labels
from starlens.session import ship_package

MAX_TOKENS = 256
BATCH_SIZE = 16


class TextClassifier(Protocol):
    labels: list[str]
    is_logits: bool

    def predict(self, texts: list[str]) -> np.ndarray: ...


class OnnxClassifier:
    """A sequence-classification model exported to ONNX with a ``tokenizers`` JSON file."""

    def __init__(self, model_path: str, tokenizer_path: str, labels: list[str], max_tokens: int = MAX_TOKENS):
        import onnxruntime
        from tokenizers import Tokenizer

        self.session = onnxruntime.InferenceSession(model_path)
        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.tokenizer.enable_truncation(max_tokens)
        self.tokenizer.enable_padding()
        self.labels, self.is_logits = labels, True
        self.inputs = {i.name for i in self.session.get_inputs()}

    def predict(self, texts: list[str]) -> np.ndarray:
        enc = self.tokenizer.encode_batch([t or "" for t in texts])
        feed = {"input_ids": np.array([e.ids for e in enc], dtype=np.int64),
                "attention_mask": np.array([e.attention_mask for e in enc], dtype=np.int64)}
        if "token_type_ids" in self.inputs:
            feed["token_type_ids"] = np.array([e.type_ids for e in enc], dtype=np.int64)
        return self.session.run(None, {k: v for k, v in feed.items() if k in self.inputs})[0]


_LOADED: dict[str, TextClassifier] = {}


def truncate_words(text: str, max_tokens: int) -> str:
    words = (text or "").split()
    return " ".join(words[:max_tokens])


def score_sentiment(reviews: DataFrame, loader: Callable[[], TextClassifier], model_name: str,
                    text_col: str = "text", batch_size: int = BATCH_SIZE, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """(review_id, model, scores array<struct<label, score>>, is_logits) for every review.

    ``loader`` runs on the workers, once per Python process, and returns the classifier.
    """
    ship_package(reviews.sparkSession)
    schema = T.StructType([
        T.StructField("review_id", T.LongType()), T.StructField("labels", T.ArrayType(T.StringType())),
        T.StructField("values", T.ArrayType(T.DoubleType())), T.StructField("is_logits", T.BooleanType()),
    ])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = _LOADED.get(model_name)
        if model is None:
            model = _LOADED[model_name] = loader()
        for pdf in batches:
            texts = [truncate_words(t, max_tokens) for t in pdf[text_col].tolist()]
            rows = []
            for i in range(0, len(texts), batch_size):
                rows.extend(np.asarray(model.predict(texts[i:i + batch_size]), dtype=float).tolist())
            yield pd.DataFrame({"review_id": pdf["review_id"].values, "labels": [list(model.labels)] * len(rows),
                                "values": rows, "is_logits": [bool(model.is_logits)] * len(rows)})

    out = reviews.select("review_id", text_col).mapInPandas(run, schema)
    scores = F.zip_with("labels", "values", lambda lab, v: F.struct(lab.alias("label"), v.alias("score")))
    return out.select("review_id", F.lit(model_name).alias("model"), scores.alias("scores"), "is_logits",
                      F.localtimestamp().alias("scored_at"))


def train_sentiment_classifier(raw_reviews: DataFrame, labels: DataFrame, seed: int = 42,
                               model_path: str | None = None) -> tuple[DataFrame, float]:
    """Train a word and word-pair multinomial Naive Bayes on human labels; score every review.

    Training rows are reviews with a clear majority human label, using only the review text.
    Reviews whose id is divisible by 5 are held out; classes are weighted by inverse frequency
    so the rarer labels are not drowned out. Returns (one row per review: review_id,
    sentiment, confidence; balanced accuracy on the held-out reviews) and saves the fitted
    pipeline to ``model_path`` when given, a folder that must not exist yet.
    """
    human = human_labels(labels).where(F.col("human").isin("neg", "neu", "pos"))
    data = raw_reviews.select("review_id", "text").join(human, "review_id")
    held = (F.col("review_id") % 5) == 0
    train = data.where(~held)
    freq = train.groupBy("human").agg(F.count(F.lit(1)).alias("_n"))
    total = train.count()
    train = train.join(freq, "human").withColumn("_w", F.lit(total) / (F.lit(3.0) * F.col("_n")))
    indexer = StringIndexer(inputCol="human", outputCol="label_idx", stringOrderType="alphabetAsc").fit(train)
    pipeline = Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="words", pattern=WS_CLASS + "+", toLowercase=True),
        NGram(n=2, inputCol="words", outputCol="pairs"),
        HashingTF(inputCol="words", outputCol="tf_words", numFeatures=1 << 14),
        HashingTF(inputCol="pairs", outputCol="tf_pairs", numFeatures=1 << 14),
        VectorAssembler(inputCols=["tf_words", "tf_pairs"], outputCol="features"),
        NaiveBayes(featuresCol="features", labelCol="label_idx", weightCol="_w", smoothing=1.0,
                   modelType="multinomial"),
        IndexToString(inputCol="prediction", outputCol="sentiment", labels=indexer.labels),
    ])
    model = pipeline.fit(indexer.transform(train))
    if model_path:
        model.write().save(model_path)
    scored_test = model.transform(data.where(held))
    per_class = (scored_test.groupBy("human")
                 .agg(F.avg((F.col("sentiment") == F.col("human")).cast("double")).alias("recall")).collect())
    balanced = sum(r["recall"] for r in per_class) / len(per_class) if per_class else float("nan")
    scored = model.transform(raw_reviews.select("review_id", "text"))
    out = scored.select("review_id", "sentiment", F.array_max(vector_to_array("probability")).alias("confidence"))
    return out, balanced


TRAINED_MODEL = "trained-sentiment"
# Human label names and the names model outputs use for them.
OUTPUT_LABELS = {"neg": "negative", "neu": "neutral", "pos": "positive"}


def score_with_pipeline(reviews: DataFrame, model: PipelineModel, model_name: str = TRAINED_MODEL,
                        max_tokens: int | None = None) -> DataFrame:
    """Scores of a pipeline saved by :func:`train_sentiment_classifier`, in the layout of ``model_outputs``.

    Every review gets a probability for negative, neutral and positive; a label that training never saw
    gets 0. Texts are read whole, or up to ``max_tokens`` words.
    """
    text = F.coalesce("text", F.lit(""))
    if max_tokens:
        text = F.array_join(F.slice(F.split(text, WS_CLASS + "+"), 1, max_tokens), " ")
    scored = model.transform(reviews.select("review_id", text.alias("text")))
    learnt = model.stages[-1].getLabels()
    values = vector_to_array("probability")
    scores = [F.struct(F.lit(name).alias("label"),
                       (F.get(values, learnt.index(label)) if label in learnt else F.lit(0.0)).alias("score"))
              for label, name in OUTPUT_LABELS.items()]
    return scored.select("review_id", F.lit(model_name).alias("model"), F.array(*scores).alias("scores"),
                         F.lit(False).alias("is_logits"), F.localtimestamp().alias("scored_at"))


def unscored_reviews(reviews: DataFrame, outputs: DataFrame, models: list[str]) -> DataFrame:
    """Reviews without a recorded output of any of ``models``."""
    return reviews.join(outputs.where(F.col("model").isin(models)).select("review_id"), "review_id", "left_anti")


def compare_scorers(sample: DataFrame, loaders: dict[str, Callable[[], TextClassifier]],
                    batch_size: int = BATCH_SIZE, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """Time each scorer over the same (already materialized) sample and summarize its labels.

    For every named loader: score all sampled texts in batches, then report n, seconds,
    mean top probability and the shares of neg/neu/pos after label mapping. Each scorer is
    one timed aggregate action over the sample, so scoring runs on the executors.
    """
    from starlens.functions.labels import probabilities, sentiment_by_lookup, top_label
    import time

    spark = sample.sparkSession
    rows = []
    for name, loader in loaders.items():
        t0 = time.perf_counter()
        scored = score_sentiment(sample, loader, name, batch_size=batch_size, max_tokens=max_tokens)
        top = top_label(probabilities(F.col("scores"), F.col("is_logits")))
        mapped = sentiment_by_lookup(top["label"])
        r = scored.agg(F.count(F.lit(1)).alias("n"), F.avg(top["score"]).alias("avg_conf"),
                       *[F.avg((mapped == lab).cast("double")).alias(f"share_{lab}") for lab in ("neg", "neu", "pos")]
                       ).collect()[0]
        rows.append((name, int(r["n"]), time.perf_counter() - t0, r["avg_conf"], r["share_neg"], r["share_neu"],
                     r["share_pos"]))
    schema = ("model string, n bigint, sec double, avg_conf double, share_neg double, share_neu double, "
              "share_pos double")
    return spark.createDataFrame(rows, schema).orderBy("sec")
