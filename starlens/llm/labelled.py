"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Columns ``text`` and ``label`` (0 or 1) of at most ``max_rows`` labelled documents.

    The sample depends on the ids alone. A document with several labels gets the one most of them
    have, 1 if even; null ids and labels are left out. Repeated documents may repeat.
    """
    votes = (labels.where(F.col(id_column).isNotNull() & F.col(label).isNotNull())
                   .groupBy(F.col(id_column).alias("labelled_id"))
                   .agg((F.avg(label) >= 0.5).cast("int").alias("label")))
    chosen = votes.orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(max_rows)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    # At most max_rows pairs of numbers, so the lookup side is small whatever the corpus.
    return texts.join(F.broadcast(chosen), F.col("id") == F.col("labelled_id")).select("id", "text", "label")


def arrays(column: pa.ChunkedArray) -> list[np.ndarray]:
    """The lists of an Arrow column as views of one NumPy array."""
    lists = column.combine_chunks()
    values, ends = lists.values.to_numpy(zero_copy_only=False), lists.offsets.to_numpy()
    return [values[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]
