"""Secrets in whole texts: a keyword automaton, anchored patterns and embedded checksums.

An Aho-Corasick automaton finds every keyword that can start a secret in one pass; the regular
expression of its kind is tried only there. Runs of hexadecimal digits have no keyword, so they
are searched as runs of one letter in an image of the text that maps each byte to its class.
Token formats that carry a checksum count only if it agrees with the rest of the token.
"""

from __future__ import annotations

import re
import zlib
from functools import cache
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlens.session import ship_package

# Kinds in the order used for spans that start together.
KINDS = ("assign", "access", "hex", "github", "npm")

ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
CHECKED_TOKEN = re.compile(r"(?:gh[opsur]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
MIN_ASSIGNED, MIN_ACCESS_KEY, MIN_HEX = 6, 20, 24

KEYWORDS = {
    "assign": ("password", "passwd", "secret", "token", "apikey", "api_key"),
    "access": ("akia",),
    "github": ("gho_", "ghp_", "ghs_", "ghu_", "ghr_"),
    "npm": ("npm_",),
}
BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
HEX_CLASS = bytes(ord("h") if c in b"0123456789abcdef" else ord(".") for c in range(256))
HEX_RUN = re.compile(rb"h{%d,}" % MIN_HEX)

SPAN_TYPE = "array<struct<kind:string,start:int,end:int>>"
SPAN_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


class Span(NamedTuple):
    """Half-open range of code points."""

    kind: str
    start: int
    end: int


@cache
def _automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for kind, words in KEYWORDS.items():
        for word in words:
            automaton.add_word(word, (kind, len(word)))
    automaton.make_automaton()
    return automaton


def checksum_agrees(body: str, check: str) -> bool:
    """Whether ``check`` is the CRC-32 of ``body`` as six base-62 digits."""
    value = 0
    for digit in check:
        value = value * 62 + BASE62.index(digit)
    return value == zlib.crc32(body.encode())


def _match(kind: str, text: str, start: int) -> tuple[int, bool] | None:
    """End of the pattern's match at ``start`` and whether it is a secret."""
    if kind == "assign":
        found = ASSIGNMENT.match(text, start)
        return found and (found.end(), len(found[2]) >= MIN_ASSIGNED)
    if kind == "access":
        found = ACCESS_KEY.match(text, start)
        return found and (found.end(), found.end() - start >= MIN_ACCESS_KEY)
    found = CHECKED_TOKEN.match(text, start)
    return found and (found.end(), checksum_agrees(found[1], found[2]))


def _hex_runs(raw: bytes) -> list[Span]:
    spans, at, points = [], 0, 0
    for run in HEX_RUN.finditer(raw.translate(HEX_CLASS)):
        points += len(raw[at:run.start()].decode("utf-8", "replace"))
        spans.append(Span("hex", points, points + len(run[0])))
        points, at = points + len(run[0]), run.end()
    return spans


def find_secrets(text: str | None) -> list[Span]:
    """All spans of ``text``, leftmost and non-overlapping within each kind."""
    if not text:
        return []
    raw = text.encode("utf-8", "replace")
    spans = _hex_runs(raw)
    lowered = raw.lower().decode("utf-8")  # only A-Z change, so positions stay
    hits = sorted((last + 1 - size, kind) for last, (kind, size) in _automaton().iter(lowered))
    consumed = dict.fromkeys(KEYWORDS, 0)
    for start, kind in hits:
        if start >= consumed[kind] and (found := _match(kind, text, start)):
            consumed[kind], is_secret = found
            if is_secret:
                spans.append(Span(kind, start, consumed[kind]))
    return sorted(spans, key=lambda s: (s.start, KINDS.index(s.kind)))


def redact(text: str | None, mask: str) -> str | None:
    """``text`` with every stretch covered by secrets replaced by ``mask``."""
    pieces, at = [], 0
    for span in find_secrets(text):
        if span.start >= at:
            pieces += [text[at:span.start], mask]
        at = max(at, span.end)
    return "".join([*pieces, text[at:]]) if pieces else text


def secret_spans(text: str = "text") -> Column:
    """Array of secrets in a text column, by start and kind; empty for null and clean texts."""

    @F.arrow_udf(SPAN_TYPE)
    def of_batch(texts: pa.Array) -> pa.Array:
        return pa.array([[s._asdict() for s in find_secrets(t)] for t in texts.to_pylist()], SPAN_ARROW)

    return of_batch(F.col(text))


def scan_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id and ``secrets`` of every row of ``docs``; other columns are ignored.

    ``secrets`` is an array of (kind, start, end) in code points, the end exclusive. Repeated rows
    and null ids are kept as they are.
    """
    ship_package(docs.sparkSession)
    return docs.select(F.col(id_column), secret_spans(text_column).alias("secrets"))


def redact_secrets(docs: DataFrame, text_column: str = "text", length_column: str | None = "n_chars",
                   mask: str = "[secret]") -> DataFrame:
    """All rows and columns of ``docs`` with secrets in the text replaced by ``mask``.

    ``length_column`` is set to the new text's length where the text changed. Null texts stay null.
    """
    ship_package(docs.sparkSession)

    @F.arrow_udf("string")
    def of_batch(texts: pa.Array) -> pa.Array:
        return pa.array([redact(t, mask) for t in texts.to_pylist()], pa.string())

    order = docs.columns
    clean = docs.withColumn("_clean_text", of_batch(F.col(text_column)))
    if length_column in order:
        clean = clean.withColumn(length_column, F.when(
            F.col("_clean_text") != F.col(text_column),
            F.length("_clean_text").cast(docs.schema[length_column].dataType)).otherwise(F.col(length_column)))
    return clean.withColumn(text_column, F.col("_clean_text")).select(order)


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document: counts of the first three kinds, their digest, and all spans as text."""
    listed = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("secrets", lambda s: s["kind"].isin(*KINDS[:3]))
    return scan_secrets(docs).select(
        "doc_id", *map(count, KINDS[:3]), F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"))
