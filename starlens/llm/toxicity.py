"""Toxic documents by a classifier chain.

Categories are predicted one after another. Each has its own linear model over words and word
beginnings, and sees the probabilities of the categories before it. While training, those
probabilities come from models that did not see the row (out of fold), so later models learn how far
earlier ones can be trusted on new text.

Labels give one verdict for a document. Finer categories take theirs from short lists of plain
words: a document has the category if it is labelled toxic and holds one of them.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlens.llm.factorization import FactorizationMachine, SparseRows
from starlens.llm.labelled import arrays, labelled_sample
from starlens.session import ship_package

# Words that mark a category inside toxic documents, in the order of the chain.
CATEGORY_WORDS = {
    "insult": ("idiot", "moron", "clown", "loser", "scum"),
    "contempt": ("stupid", "trash", "pathetic", "worthless", "disgusting"),
}
VERDICT = "toxic"
WORD_FEATURES = 1 << 18
# Beginnings of words that are features too, which catches inflected and compound forms.
PREFIX_BYTES = (5, 6, 8)
FOLDS = 3
# Labelled documents used for fitting, at most.
MAX_TRAINING_ROWS = 8_000
TOXIC_FROM = 0.2

# Lower-cases A-Z and turns all other ASCII characters but a-z into spaces.
WORD_BYTES = bytes(ord(chr(c).lower()) if chr(c).isalpha() else 32 for c in range(128)) + bytes(range(128, 256))


def word_features(text: bytes | None) -> np.ndarray:
    """Feature ids of the distinct words and word beginnings of a text."""
    words = set((text or b"").translate(WORD_BYTES).split())
    found = words.union(*({w[:n] for w in words} for n in PREFIX_BYTES))
    return np.fromiter(map(zlib.crc32, found), np.int64, len(found)) % WORD_FEATURES


class ClassifierChain:
    """Linear models of ``categories``, each fed with the probabilities of those before it."""

    def __init__(self, categories: list[str]) -> None:
        self.categories = categories
        self.models: list[FactorizationMachine] = []

    def _rows(self, ids: list[np.ndarray]) -> tuple[SparseRows, np.ndarray]:
        """Rows that end in a feature for each category, zero until it is known, and where these stand."""
        n = len(self.categories)
        known = WORD_FEATURES + np.arange(n, dtype=np.int32)
        values = np.zeros(n, np.float32)
        rows = SparseRows.of([(np.concatenate([i.astype(np.int32), known]),
                               np.concatenate([np.ones(len(i), np.float32), values])) for i in ids])
        return rows, np.cumsum(rows.lengths) - n

    def _fit_one(self, rows: SparseRows, labels: np.ndarray, subset: np.ndarray | None = None) -> FactorizationMachine:
        model = FactorizationMachine(WORD_FEATURES + len(self.categories), factors=0, rate=0.2, l1=2e-4, epochs=8)
        return model.fit(rows, labels, subset)

    def fit(self, ids: list[np.ndarray], labels: np.ndarray) -> ClassifierChain:
        """``labels``: a 0/1 column for each category."""
        rows, known = self._rows(ids)
        fold = np.arange(len(labels)) % FOLDS
        for i in range(len(self.categories)):
            self.models.append(self._fit_one(rows, labels[:, i]))
            if i + 1 < len(self.categories):
                unseen = np.zeros(len(labels))
                for k in range(FOLDS):
                    model = self._fit_one(rows, labels[:, i], np.flatnonzero(fold != k))
                    unseen[fold == k] = model.probabilities(rows.take(np.flatnonzero(fold == k)))
                rows.values[known + i] = chain_value(unseen)
        return self

    def probabilities(self, ids: list[np.ndarray]) -> np.ndarray:
        """A row for each text and a column for each category."""
        rows, known = self._rows(ids)
        found = np.zeros((len(ids), len(self.models)))
        for i, model in enumerate(self.models):
            found[:, i] = model.probabilities(rows)
            rows.values[known + i] = chain_value(found[:, i])
        return found


def chain_value(probability: np.ndarray) -> np.ndarray:
    """What later models see of an earlier category: its scaled log-odds."""
    bounded = np.clip(probability, 1e-4, 1 - 1e-4)
    return np.log(bounded / (1 - bounded)) / 4


def train_toxicity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   max_rows: int = MAX_TRAINING_ROWS) -> ClassifierChain:
    """A chain fitted to at most ``max_rows`` labelled documents."""
    ship_package(docs.sparkSession)

    @F.arrow_udf("array<int>")
    def of_batch(texts: pa.Array) -> pa.Array:
        return pa.array([word_features(t).astype(np.int32) for t in texts.to_pylist()], pa.list_(pa.int32()))

    sample = labelled_sample(docs, labels, VERDICT, max_rows, id_column, text_column)
    words = {name: F.when(F.coalesce(F.col("text"), F.lit("")).rlike(rf"(?i)\b({'|'.join(w)})\b"), F.col("label"))
                    .otherwise(0) for name, w in CATEGORY_WORDS.items()}
    rows = sample.select("id", of_batch(F.col("text").cast("binary")).alias("ids"), *[c.alias(n) for n, c in words.items()],
                         F.col("label").alias(VERDICT))
    table, categories = rows.toArrow().sort_by("id"), [*CATEGORY_WORDS, VERDICT]
    return ClassifierChain(categories).fit(
        arrays(table["ids"]), np.stack([table[c].to_numpy() for c in categories], axis=1))


def toxicity_scores(chain: ClassifierChain, text: str = "text") -> Column:
    """Struct of the probability of each category; null texts count as empty."""
    kinds = pa.struct([(c, pa.float64()) for c in chain.categories])

    @F.arrow_udf(f"struct<{','.join(f'{c}:double' for c in chain.categories)}>")
    def of_batch(texts: pa.Array) -> pa.Array:
        parts = [chain.probabilities([word_features(t.as_py()) for t in texts[i:i + 256]])
                 for i in range(0, len(texts), 256)]
        scores = np.concatenate(parts or [np.zeros((0, len(chain.categories)))])
        return pa.StructArray.from_arrays([pa.array(c) for c in scores.T], fields=list(kinds))

    return of_batch(F.col(text).cast("binary"))


def toxicity_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: the probability of each category and whether it counts as ``toxic``.

    Repeated rows are scored alike, and null ids are kept.
    """
    scored = docs.select("doc_id", toxicity_scores(train_toxicity(docs, labels)).alias("p"))
    return scored.select("doc_id", *[F.col(f"p.{c}").alias(f"{c}_score") for c in (*CATEGORY_WORDS, VERDICT)],
                         (F.col(f"p.{VERDICT}") >= TOXIC_FROM).alias("toxic"))


def drop_toxic(docs: DataFrame, labels: DataFrame, text_column: str = "text", **options) -> DataFrame:
    """``docs`` without toxic documents; columns are unchanged."""
    order = docs.columns
    chain = train_toxicity(docs, labels, text_column=text_column, **options)
    return (docs.withColumn("_toxicity", toxicity_scores(chain, text_column))
                .where(F.col(f"_toxicity.{VERDICT}") < TOXIC_FROM).select(order))
