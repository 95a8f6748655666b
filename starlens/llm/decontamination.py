"""Benchmark passages in training documents: a broadcast set of word windows, scanned and verified.

Benchmark items are cut into windows of ``window_words`` consecutive words; a shorter item is one
window. Documents are scanned once: each word becomes its number in the benchmark's vocabulary, a
polynomial hash of every window is looked up among the benchmark's, and a hit counts only if the
words themselves agree. The benchmark is broadcast in blocks of bounded size, one scan for each, so
a larger benchmark costs more scans and never more memory.
"""

from __future__ import annotations

import re
from collections import defaultdict
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlens.session import ship_package

WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
# Lower-cases A-Z and turns every other ASCII character that is no digit or letter into a space.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
MULTIPLIER = 0x9E3779B97F4A7C15
# Benchmark text broadcast at a time, in characters; its index takes some tens of bytes for each.
BLOCK_CHARS = 4_000_000

HITS_TYPE = "struct<n_words:long,spans:array<struct<start:int,end:int>>,items:array<string>>"
HITS_ARROW = pa.struct([
    ("n_words", pa.int64()),
    ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
    ("items", pa.list_(pa.string()))])


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(WORD_BYTES).split()


def _window_hashes(numbers: np.ndarray, width: int) -> np.ndarray:
    total = np.zeros(len(numbers) - width + 1, np.uint64)
    for i in range(width):
        total = total * np.uint64(MULTIPLIER) + numbers[i:i + len(total)]
    return total


class WindowIndex:
    """Word windows of benchmark items, by width, with the items that hold them."""

    def __init__(self, items: list[tuple[str | None, bytes | None]], window_words: int) -> None:
        self.numbers: dict[bytes, int] = {}
        holders: dict[int, dict[tuple[int, ...], set]] = defaultdict(lambda: defaultdict(set))
        for item, text in items:
            ids = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in words_of(text)]
            width = min(window_words, len(ids))
            for i in range(len(ids) - width + 1 if ids else 0):
                holders[width][tuple(ids[i:i + width])].add(item)
        self.tables = {}
        for width, windows in holders.items():
            words = np.array(list(windows), np.uint64).reshape(-1, width)
            hashes = np.concatenate([_window_hashes(w, width) for w in words])
            order = np.argsort(hashes, kind="stable")
            owners = [sorted(x for x in s if x is not None) for s in windows.values()]
            self.tables[width] = hashes[order], words[order], [owners[i] for i in order]

    def scan(self, text: bytes | None) -> dict:
        """Number of words, merged spans of hit words and items found in ``text``."""
        words = words_of(text)
        numbers = np.fromiter(map(self.numbers.get, words, repeat(0)), np.uint64, len(words))
        edges, items = np.zeros(len(words) + 1, np.int64), set()
        unknown = np.concatenate([[0], np.cumsum(numbers == 0)])
        for width, (hashes, windows, owners) in self.tables.items():
            if len(words) < width:
                continue
            starts = np.flatnonzero(unknown[width:] == unknown[:-width])  # all words known
            if not len(starts):
                continue
            looked_up = _window_hashes(numbers, width)[starts]
            low, high = np.searchsorted(hashes, looked_up), np.searchsorted(hashes, looked_up, "right")
            while (open_ := low < high).any():  # more than one turn only where hashes coincide
                starts, low, high = starts[open_], low[open_], high[open_]
                same = (numbers[starts[:, None] + np.arange(width)] == windows[low]).all(axis=1)
                np.add.at(edges, starts[same], 1)
                np.add.at(edges, starts[same] + width, -1)
                for i in np.unique(low[same]):
                    items.update(owners[i])
                low = low + 1
        hit = np.concatenate([[False], np.cumsum(edges[:-1]) > 0, [False]])
        bounds = np.flatnonzero(hit[1:] != hit[:-1]).tolist()
        return {"n_words": len(words), "items": sorted(items),
                "spans": [{"start": a, "end": b} for a, b in zip(bounds[::2], bounds[1::2], strict=True)]}


def _scanned(text: Column, index: Broadcast) -> Column:
    @F.arrow_udf(HITS_TYPE)
    def of_batch(texts: pa.Array) -> pa.Array:
        return pa.array(map(index.value.scan, texts.to_pylist()), HITS_ARROW)

    return of_batch(text.cast("binary"))


def _hits(text_column: str, benchmark: DataFrame, window_words: int, item_column: str, item_text: str) -> list[Column]:
    """A column of hits for each bounded block of the benchmark."""
    context = benchmark.sparkSession.sparkContext
    items = benchmark.select(F.col(item_column).cast("string").alias("item"), F.col(item_text).alias("text"))
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = chars // BLOCK_CHARS + 1
    columns = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).select(
            "item", F.col("text").cast("binary")).collect()
        index = context.broadcast(WindowIndex([(r[0], r[1] and bytes(r[1])) for r in rows], window_words))
        columns.append(_scanned(F.col(text_column), index))
    return columns


def _covered(spans: Column) -> Column:
    """Words inside any of ``spans``, which are sorted by start."""
    start = F.struct(F.lit(0).alias("count"), F.lit(0).alias("upto"))
    return F.aggregate(spans, start, lambda done, s: F.struct(
        (done["count"] + F.greatest(F.lit(0), s["end"] - F.greatest(s["start"], done["upto"]))).alias("count"),
        F.greatest(done["upto"], s["end"]).alias("upto")), lambda done: done["count"].cast("long"))


def find_contamination(docs: DataFrame, benchmark: DataFrame, text_column: str = "text", window_words: int = 10,
                       item_column: str = "item_id", item_text: str = "text") -> DataFrame:
    """``docs`` plus a struct column ``contamination`` about the benchmark passages in each text.

    Its fields: ``n_words``, ``n_hit`` (words inside any benchmark window), ``spans`` (their word
    positions, the end exclusive) and ``items`` (ids of items with a window in the text, as strings).
    Null texts have no words. Repeated items count once; an item with a null id marks words and is
    not listed. An input column called ``contamination`` is replaced.
    """
    ship_package(docs.sparkSession)
    blocks = _hits(text_column, benchmark, window_words, item_column, item_text)
    names = [f"_hits_{i}" for i in range(len(blocks))]
    found = docs.withColumns(dict(zip(names, blocks, strict=True)))
    spans = F.array_sort(F.concat(*[F.col(f"{n}.spans") for n in names]))
    items = F.array_sort(F.array_distinct(F.concat(*[F.col(f"{n}.items") for n in names])))
    return found.withColumn("contamination", F.struct(
        F.col(f"{names[0]}.n_words").alias("n_words"), _covered(spans).alias("n_hit"),
        spans.alias("spans"), items.alias("items"))).drop(*names)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """``docs`` without the documents that hold a benchmark window; columns are unchanged."""
    order = docs.columns
    return find_contamination(docs, benchmark, **options).where("contamination.n_hit = 0").select(order)


def cut_words(text: bytes | None, spans: list[dict]) -> bytes | None:
    """``text`` without the words inside ``spans`` and what stands between them."""
    if not spans:
        return text
    words = [m.span() for m in WORD.finditer(text)]
    pieces, at = [], 0
    for span in spans:
        pieces.append(text[at:max(at, words[span["start"]][0])])
        at = max(at, words[span["end"] - 1][1])
    return b"".join([*pieces, text[at:]])


def remove_contaminated_spans(docs: DataFrame, benchmark: DataFrame, text_column: str = "text", **options) -> DataFrame:
    """``docs`` with benchmark passages cut out of the texts; rows and columns are unchanged."""

    @F.arrow_udf("binary")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(map(cut_words, texts.to_pylist(), spans.to_pylist()), pa.binary())

    order = docs.columns
    found = find_contamination(docs, benchmark, text_column, **options)
    return found.withColumn(text_column, cut(
        F.col(text_column).cast("binary"), F.col("contamination.spans")).cast("string")).select(order)


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: words, hit words, number and digest of the items found, and a verdict."""
    found = find_contamination(docs.select("doc_id", "text"), benchmark).select("doc_id", "contamination.*")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
