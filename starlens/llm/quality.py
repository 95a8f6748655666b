"""Text quality by a factorisation machine over words, structure statistics and metadata.

Each document becomes a set of binary features, hashed into one table: its distinct words, with a
joint weight that does not grow with the text; statistics of its structure (shares of capitals,
symbols and digits, repetition of words and lines, word and line lengths) as steps of a scale; and
its length in characters. The machine learns which of them matter alone and which in pairs.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlens.llm.factorization import FactorizationMachine, SparseRows
from starlens.llm.labelled import arrays, labelled_sample
from starlens.session import ship_package

FEATURES = 1 << 16
FACTORS = 8
# Labelled documents used for fitting, at most.
MAX_TRAINING_ROWS = 8_000
GOOD_FROM = 0.3

ASCII_UPPER = np.arange(65, 91)
ASCII_DIGIT = np.arange(48, 58)
ASCII_SYMBOL = np.array([c for c in range(33, 127) if not chr(c).isalnum()])


def _step(value: float) -> int:
    """Place of a share on a scale that is fine near zero and near one."""
    value = min(max(value, 1e-4), 1 - 1e-4)
    return round(1.5 * math.log(value / (1 - value)))


def structure(raw: bytes, words: list[bytes]) -> dict[str, int]:
    """Steps of the structure statistics of a text and its words."""
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    size, n = max(len(raw), 1), max(len(words), 1)
    lines = [x for x in raw.split(b"\n") if x.strip()]
    frequent = Counter(words).most_common(1)
    return {
        "characters": round(2 * math.log2(len(raw) + 1)),
        "upper": _step(counts[ASCII_UPPER].sum() / size),
        "digit": _step(counts[ASCII_DIGIT].sum() / size),
        "symbol": _step(counts[ASCII_SYMBOL].sum() / size),
        "distinct words": _step(len(set(words)) / n),
        "top word": _step(frequent[0][1] / n if frequent else 0.0),
        "distinct lines": _step(len(set(lines)) / max(len(lines), 1)),
        "word length": round(4 * math.log2(size / n)),
        "line length": round(math.log2(size / max(len(lines), 1))),
    }


def features(text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """Feature ids and values of a text; null counts as empty."""
    raw = text or b""
    words = raw.split()
    distinct = set(raw.lower().split())
    ids = np.fromiter(map(zlib.crc32, distinct), np.int64, len(distinct))
    shape = np.array([zlib.crc32(f"{k} {v}".encode()) for k, v in structure(raw, words).items()], np.int64)
    values = np.ones(len(ids) + len(shape), np.float32)
    values[:len(ids)] = 1 / math.sqrt(max(len(ids), 1))
    return np.concatenate([ids, shape]) % FEATURES, values


def fit_quality(texts: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray) -> FactorizationMachine:
    """Fit to the features of texts and their 0/1 ``labels``."""
    return FactorizationMachine(FEATURES, FACTORS).fit(SparseRows.of(texts), labels)


def train_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", id_column: str = "doc_id",
                  text_column: str = "text", max_rows: int = MAX_TRAINING_ROWS) -> FactorizationMachine:
    """A model fitted to at most ``max_rows`` labelled documents; constant if they are all alike."""
    ship_package(docs.sparkSession)

    @F.arrow_udf("struct<ids:array<int>,values:array<float>>")
    def of_batch(texts: pa.Array) -> pa.Array:
        found = [features(t) for t in texts.to_pylist()]
        return pa.array([{"ids": i.astype(np.int32), "values": v} for i, v in found],
                        pa.struct([("ids", pa.list_(pa.int32())), ("values", pa.list_(pa.float32()))]))

    sample = labelled_sample(docs, labels, label, max_rows, id_column, text_column)
    marked = sample.select("id", of_batch(F.col("text").cast("binary")).alias("f"), "label")
    rows = marked.select("id", "f.*", "label").toArrow().sort_by("id")
    return fit_quality(list(zip(arrays(rows["ids"]), arrays(rows["values"]), strict=True)), rows["label"].to_numpy())


def quality_score(model: FactorizationMachine, text: str = "text") -> Column:
    """Probability that a text is good, for null and empty texts too."""

    @F.arrow_udf("double")
    def of_batch(texts: pa.Array) -> pa.Array:
        scores = [model.probabilities(SparseRows.of([features(t.as_py()) for t in texts[i:i + 256]]))
                  for i in range(0, len(texts), 256)]
        return pa.array(np.concatenate(scores or [np.zeros(0)]))

    return of_batch(F.col(text).cast("binary"))


def quality_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document by a model that never saw a fifth of the labels.

    ``held_out`` marks that fifth, chosen by a checksum of the id, so that accuracy can be measured
    on it. Repeated rows are scored alike; a null id is never held out.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    model = train_quality(docs, labels.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), quality_score(model).alias("score")).select(
        "*", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))
