"""Exact ranked search of documents by the words of queries, through ball trees over sparse vectors.

A document's score for a query is an inner product: the query has a weight for each of its terms, the
document a value that grows with the term's occurrences and falls with its length. Each task gathers its
documents into ball trees. The score of every document in a ball is at most the query's product with the
centre plus the query's norm times the radius, rounded up. So the tree is searched best bound first, and
balls that can't reach the best scores found so far are skipped. The documents of the others are scored
in whole numbers.

Queries are read in blocks of bounded size, one scan of the texts for each block. The scan leaves a small
table with the counts of the block's terms, which every group of queries in the block then searches.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from heapq import heappop, heappush
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starlens.llm.decontamination import words_of
from starlens.llm.storage import written
from starlens.session import ship_package

TOP_DOCUMENTS = 20
# Query text that is looked for in one scan, and searched for at a time, in characters.
SCAN_CHARS = 4_000_000
SEARCH_CHARS = 100_000
# Documents of one tree and of one leaf.
TREE_DOCUMENTS = 4096
LEAF_DOCUMENTS = 64
# Numbers per document by which trees are split.
SKETCH_SIZE = 16
# Bounds are raised by more than their rounding errors, which stay below 1e-12 of the values.
ROUNDING = 1e-9

COUNTS_TYPE = "struct<n_terms:long,terms:array<int>,counts:array<int>>"
COUNTS_ARROW = pa.struct([("n_terms", pa.int64()), ("terms", pa.list_(pa.int32())), ("counts", pa.list_(pa.int32()))])


def _term_counts(numbers: Broadcast):
    """Number of terms of each text, and the occurrences of those that have a number."""
    @F.arrow_udf(COUNTS_TYPE)
    def of_batch(texts: pa.Array) -> pa.Array:
        found = []
        for text in texts:
            words = words_of(text.as_py())
            known = np.fromiter(map(numbers.value.get, words, repeat(-1)), np.int32, len(words))
            terms, counts = np.unique(known[known >= 0], return_counts=True)
            found.append({"n_terms": len(words), "terms": terms, "counts": counts.astype(np.int32)})
        return pa.array(found, COUNTS_ARROW)

    return of_batch


class BallTree:
    """Documents as sparse whole-number vectors in nested balls, each a run of the documents' order."""

    def __init__(self, ids: np.ndarray, sizes: np.ndarray, terms: np.ndarray, values: np.ndarray, width: int) -> None:
        """``sizes`` has the number of terms of each document, none of them zero."""
        starts = np.cumsum(sizes) - sizes
        signs = np.random.default_rng(0).choice([-1.0, 1.0], (width, SKETCH_SIZE))
        sketch = np.add.reduceat(signs[terms] * values[:, None], starts)
        order, self.nodes = np.arange(len(ids)), []
        self._split(order, sketch, 0, len(ids))
        picked = np.repeat(starts[order] - (np.cumsum(sizes[order]) - sizes[order]), sizes[order]) + np.arange(len(terms))
        self.ids, self.terms, self.values = ids[order], terms[picked], values[picked]
        self.ends = np.concatenate([[0], np.cumsum(sizes[order])])
        self.centres = np.zeros((len(self.nodes), width))
        self.radii = np.zeros(len(self.nodes))
        for i, (low, high, *_) in enumerate(self.nodes):
            inside = slice(self.ends[low], self.ends[high])
            real = self.values[inside].astype(float)
            centre = np.bincount(self.terms[inside], real, width) / (high - low)
            rows = self.ends[low:high] - self.ends[low]
            square = np.add.reduceat(real * real, rows)
            apart = square - 2 * np.add.reduceat(real * centre[self.terms[inside]], rows) + centre @ centre
            self.centres[i] = centre
            self.radii[i] = math.sqrt(max(0.0, (apart + ROUNDING * (square + centre @ centre)).max()))

    def _split(self, order: np.ndarray, sketch: np.ndarray, low: int, high: int) -> int:
        """Put documents ``low`` to ``high`` in order and add their balls; returns the number of the outer one."""
        node = len(self.nodes)
        self.nodes.append((low, high))
        if high - low > LEAF_DOCUMENTS:
            part = order[low:high]
            axis = sketch[part].var(axis=0).argmax()
            order[low:high] = part[np.argsort(sketch[part, axis], kind="stable")]
            middle = (low + high) // 2
            self.nodes[node] += (self._split(order, sketch, low, middle), self._split(order, sketch, middle, high))
        return node

    def bounds(self, weights: np.ndarray) -> np.ndarray:
        """No document of a ball (row) has a higher score for a query (row of ``weights``, column of the result)."""
        norms = np.sqrt((weights * weights).sum(axis=1))
        return (self.centres @ weights.T + self.radii[:, None] * norms) * (1 + ROUNDING) + 1

    def search(self, weights: np.ndarray, bounds: np.ndarray, best: list[tuple[int, int]], top: int) -> list[tuple[int, int]]:
        """``best`` with this tree's documents: the ``top`` pairs of negated score and id, lowest first."""
        waiting = [(-bounds[0], 0)]
        while waiting and (len(best) < top or -waiting[0][0] >= -best[-1][0]):
            low, high, *inner = self.nodes[heappop(waiting)[1]]
            for child in inner:
                heappush(waiting, (-bounds[child], child))
            if not inner:
                inside = slice(self.ends[low], self.ends[high])
                scores = np.add.reduceat(self.values[inside] * weights[self.terms[inside]], self.ends[low:high] - self.ends[low])
                good = np.flatnonzero(scores >= (-best[-1][0] if len(best) == top else 1))
                if len(good):
                    best = sorted(best + list(zip((-scores[good]).tolist(), self.ids[low:high][good].tolist())))[:top]
        return best


class QueryGroup:
    """Queries as rows of whole-number weights over the terms that any of them has."""

    def __init__(self, queries: list[Row], numbers: dict[bytes, int], weights: np.ndarray) -> None:
        words = [[numbers[w] for w in words_of(q["text"])] for q in queries]
        terms = np.unique([t for w in words for t in w]).astype(np.int64)
        self.items = [q["item"] for q in queries]
        self.columns = np.full(len(weights) + 1, -1)
        self.columns[terms] = np.arange(len(terms))
        self.weights = np.zeros((len(queries), len(terms)), np.int64)
        for row, found in zip(self.weights, words, strict=True):
            np.add.at(row, self.columns[found], weights[found])

    def trees(self, batches: Iterator[pa.RecordBatch], documents: int, all_terms: int) -> Iterator[BallTree]:
        """Trees of the documents that have a term of the group."""
        for batch in batches:
            for start in range(0, batch.num_rows, TREE_DOCUMENTS):
                part = batch.slice(start, TREE_DOCUMENTS)
                sizes = part["terms"].value_lengths().to_numpy()
                rows = np.repeat(np.arange(len(sizes)), sizes)
                terms = self.columns[part["terms"].flatten().to_numpy()]
                here = terms >= 0
                rows, terms, tf = rows[here], terms[here], part["counts"].flatten().to_numpy()[here].astype(np.int64)
                if not len(rows):
                    continue
                length = 75 + 25 * part["n_terms"].to_numpy()[rows] * documents // all_terms
                held, sizes = np.unique(rows, return_counts=True)
                yield BallTree(part["id"].to_numpy()[held], sizes, terms, 10**9 * tf // (1000 * tf + 12 * length), len(self.weights[0]))


def _searched(group: Broadcast, documents: int, all_terms: int, top: int, item_type: T.DataType):
    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type
        queries = group.value
        best: list[list[tuple[int, int]]] = [[] for _ in queries.items]
        for tree in queries.trees(batches, documents, all_terms):
            bounds = tree.bounds(queries.weights.astype(float))
            for i, weights in enumerate(queries.weights):
                best[i] = tree.search(weights, bounds[:, i], best[i], top)
        rows = [(i, queries.items[i], doc, -score) for i, found in enumerate(best) for score, doc in found]
        if rows:
            yield pa.record_batch(list(zip(*rows)), schema=pa.schema([
                ("query", pa.int32()), ("item", to_arrow_type(item_type)), ("doc", pa.int64()), ("score", pa.int64())]))

    return of_task


def _groups(queries: list[Row]) -> Iterator[list[Row]]:
    group, chars = [], 0
    for query in queries:
        if group and chars + len(query["text"]) > SEARCH_CHARS:
            yield group
            group, chars = [], 0
        group.append(query)
        chars += len(query["text"])
    yield group


def _search_block(docs: DataFrame, queries: list[Row], top: int, item_type: T.DataType) -> Iterator[DataFrame]:
    """The best documents of each task for the queries, a written table for each group of them."""
    context = docs.sparkSession.sparkContext
    numbers: dict[bytes, int] = {}
    for query in queries:
        for word in words_of(query["text"]):
            numbers.setdefault(word, len(numbers))
    shared = context.broadcast(numbers)
    counted = written(docs.select("id", _term_counts(shared)("text").alias("found")).select("id", "found.*")
                          .where("n_terms > 0"), "term-counts")
    shared.unpersist()
    documents, all_terms = counted.agg(F.count(F.lit(1)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    holders = np.zeros(len(numbers))
    # One row for each term of the block at most.
    for term, count in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holders[term] = count
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holders], np.int64)
    for group in _groups(queries):
        prepared = context.broadcast(QueryGroup(group, numbers, weights))
        schema = T.StructType().add("query", "integer").add("item", item_type).add("doc", "long").add("score", "long")
        found = counted.where("id is not null and size(terms) > 0").mapInArrow(
            _searched(prepared, documents, all_terms, top, item_type), schema)
        in_order = Window.partitionBy("query").orderBy(F.desc("score"), "doc")
        yield written(found.withColumn("rank", F.row_number().over(in_order)).where(F.col("rank") <= top), "search-results")
        prepared.unpersist()


def rank_documents(docs: DataFrame, queries: DataFrame, top: int = TOP_DOCUMENTS, id_column: str = "doc_id",
                   text_column: str = "text", item_column: str = "item_id", item_text: str = "text") -> DataFrame:
    """The ``top`` best documents for each query, with ``rank`` (from 1) and a whole-number ``score``.

    Terms are runs of ASCII letters, digits and characters beyond ASCII; A-Z count as a-z. Only scores
    above 0 are listed, equal ones by ascending document id. Null and empty texts have no terms and don't
    count as documents. Documents with a null id count but are never listed; repeated ones are listed
    singly. Equal query rows count once; queries that share an id but not their text are ranked apart.
    Document ids are whole numbers. Other columns are left out.
    """
    ship_package(docs.sparkSession)
    item_type = queries.schema[item_column].dataType
    asked = queries.select(F.col(item_column).alias("item"), F.col(item_text).cast("binary").alias("text")).where(
        "length(text) > 0").distinct()
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("binary").alias("text"))
    blocks = (asked.agg(F.sum(F.length("text"))).first()[0] or 0) // SCAN_CHARS + 1
    found = []
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).orderBy("item", "text").collect()
        if rows:
            found += _search_block(texts, rows, top, item_type)
    if not found:
        return docs.sparkSession.createDataFrame([], T.StructType().add(item_column, item_type).add("rank", "integer")
                                                 .add(id_column, "long").add("score", "long"))
    return reduce(DataFrame.union, found).select(
        F.col("item").alias(item_column), "rank", F.col("doc").alias(id_column), "score")
