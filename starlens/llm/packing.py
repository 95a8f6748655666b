"""Packing of tokenized documents into training sequences of one length, with almost no padding.

Each task packs the documents it reads, so nothing is shuffled and no task holds more than a pool of
them. Long documents first give whole sequences. What is left of each document waits in the pool by
length. A sequence then takes the longest waiting piece, and a subset-sum search over the lengths still
waiting (one bit for each sum that can be reached) finds the pieces that fill the rest of it most
closely. Where the fill isn't exact, one more piece is cut to fit. Only the last sequence of a task can
need padding.
"""

from __future__ import annotations

import os
import re
import string
from bisect import insort
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import batched
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starlens.session import ship_package

SEQUENCE_TOKENS = 1024
# Id that ends each document.
END_ID = 0
# Pieces that wait for a sequence, and rows handed on at a time.
POOL_PIECES = 2000
OUTPUT_ROWS = 1000
# Text pieces whose ids a worker remembers, and new ones that it encodes together.
REMEMBERED_PIECES = 2_000_000
PIECES_AT_ONCE = 100
# Characters of text whose pieces are looked up together.
TEXT_AT_ONCE = 50_000

# The characters that Unicode counts as white space. No token of a byte-level vocabulary reaches over the
# start of a white-space run, so the pieces between such places have the same ids as the whole text.
SPACE = "".join(map(chr, [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))
# Nor does one reach from a letter or digit to one of these; an apostrophe may belong to both.
MARKS = string.punctuation.replace("'", "")
PIECE = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
# Stands between pieces that are encoded together. A piece has white space only at its start, so none holds this.
BETWEEN = "\0 \0"


def in_groups(texts: Iterable[str | None], characters: int = TEXT_AT_ONCE) -> Iterator[list[str]]:
    """The texts in lists that end once they hold ``characters`` characters; None becomes an empty text."""
    group, size = [], 0
    for text in texts:
        group.append(text or "")
        size += len(group[-1])
        if size >= characters:
            yield group
            group, size = [], 0
    if group:
        yield group


class TextEncoder:
    """Token ids of texts as little-endian 32-bit numbers, from a byte-level tokenizer file.

    Pieces of text repeat, so their ids are remembered. Names of special tokens in a text are plain text.
    """

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            self.definition = file.read()
        self.tokenizer = None
        self.known: dict[str, bytes] = {}

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        if self.tokenizer is None:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task has one core
            from tokenizers import AddedToken, Tokenizer
            self.tokenizer = Tokenizer.from_str(self.definition)
            self.tokenizer.encode_special_tokens = True
            self.tokenizer.no_truncation()
            self.tokenizer.add_tokens([AddedToken(BETWEEN, normalized=False)])
            self.between = self.tokenizer.token_to_id(BETWEEN)
        for group in in_groups(texts):
            pieces = [PIECE.findall(text) for text in group]
            found = set().union(*pieces)
            new = found.difference(self.known)
            if new and len(self.known) > REMEMBERED_PIECES:
                self.known.clear()
                new = found
            self._learn(new)
            for of_text in pieces:
                yield b"".join(map(self.known.__getitem__, of_text))

    def _learn(self, pieces: set[str]) -> None:
        marked = []
        parts = set()
        for piece in pieces:
            word = piece.rstrip(MARKS)
            if len(word) < len(piece) and word[-1:].isalnum():
                marks = piece[len(word):]
                marked.append((piece, word, marks))
                parts.update((word, marks))
            else:
                parts.add(piece)
        for some in batched(parts.difference(self.known), PIECES_AT_ONCE):
            self._encode_together(some)
        for piece, word, marks in marked:
            self.known[piece] = self.known[word] + self.known[marks]

    def _encode_together(self, pieces: tuple[str, ...]) -> None:
        found, = self.tokenizer.encode_batch_fast([BETWEEN.join(pieces)], add_special_tokens=False)
        ids = np.array(found.ids, "<u4")
        ends = (4 * np.flatnonzero(ids == self.between)).tolist()
        data = ids.tobytes()
        for piece, start, end in zip(pieces, [0, *(end + 4 for end in ends)], [*ends, len(data)], strict=True):
            self.known[piece] = data[start:end]


def closest_fill(waiting: dict[int, int], lengths: Iterable[int], room: int) -> dict[int, int]:
    """How many pieces of each length fill ``room`` best without exceeding it.

    ``waiting`` has the number of pieces by length; ``lengths`` gives the order in which they are tried.
    Bit ``s`` of ``sums`` is set when some choice adds up to ``s``. Going back over the steps, a step's
    pieces are taken only where the sum could not be reached without them.
    """
    sums, within, steps = 1, (1 << room + 1) - 1, []
    for length in lengths:
        count = min(waiting[length], room // length)
        part = 1
        while count:
            part = min(part, count)
            steps.append((length, part, sums))
            sums |= sums << length * part & within
            count -= part
            part *= 2
        if sums >> room:
            break
    total, taken = sums.bit_length() - 1, defaultdict(int)
    for length, part, before in reversed(steps):
        if not before >> total & 1:
            taken[length] += part
            total -= length * part
    return taken


class SequencePacker:
    """Turns documents into pieces with a place in a sequence; sequences count up from ``first``."""

    def __init__(self, size: int, first: int = 0) -> None:
        self.size, self.next = size, first
        self.pieces: dict[int, list[tuple]] = defaultdict(list)  # (document, start) by length
        self.lengths: list[int] = []  # those with pieces, shortest first
        self.count = self.tokens = 0

    def _wait(self, length: int, document: tuple, start: int) -> None:
        if not self.pieces[length]:
            insort(self.lengths, length)
        self.pieces[length].append((document, start))
        self.count += 1
        self.tokens += length

    def _take(self, length: int) -> tuple:
        document, start = self.pieces[length].pop()
        if not self.pieces[length]:
            self.lengths.remove(length)
        self.count -= 1
        self.tokens -= length
        return document, start, length

    def _sequence(self, pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for document, start, length in pieces:
            yield document, start, length, self.next, offset
            offset += length
        self.next += 1

    def add(self, document: tuple) -> Iterator[tuple]:
        """A document as (id, ids, number of ids); its whole sequences come back at once."""
        whole, rest = divmod(document[2], self.size)
        for i in range(whole):
            yield from self._sequence([(document, i * self.size, self.size)])
        if rest:
            self._wait(rest, document, whole * self.size)

    def fill(self) -> Iterator[tuple]:
        """Full sequences from the waiting pieces; less than one sequence goes on waiting."""
        while self.tokens >= self.size:
            pieces = [self._take(self.lengths[-1])]
            room = self.size - pieces[0][2]
            taken = closest_fill({n: len(self.pieces[n]) for n in self.lengths},
                                 (n for n in reversed(self.lengths) if n <= room), room)
            for length, count in taken.items():
                pieces += [self._take(length) for _ in range(count)]
            room -= sum(length * count for length, count in taken.items())
            if room:
                document, start, length = self._take(self.lengths[-1])
                pieces.append((document, start, room))
                self._wait(length - room, document, start + room)
            yield from self._sequence(pieces)

    def rest(self) -> Iterator[tuple]:
        """All pieces, the last ones in a sequence that isn't full."""
        yield from self.fill()
        if self.count:
            yield from self._sequence([self._take(self.lengths[-1]) for _ in range(self.count)])


def _placed(batches: Iterable[pa.RecordBatch], encoder: TextEncoder, packer: SequencePacker, end_id: int) -> Iterator[tuple]:
    end = pack("<I", end_id)
    for batch in batches:
        for key, ids in zip(batch["id"].to_pylist(), encoder.encode(t.as_py() for t in batch["text"])):
            yield from packer.add((key, ids + end, len(ids) // 4 + 1))
            if packer.count >= POOL_PIECES:
                yield from packer.fill()
    yield from packer.rest()


def _rows(placed: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    rows = []
    for (key, ids, tokens), start, length, sequence, offset in placed:
        rows.append((key, start, length, ids[4 * start:4 * (start + length)], tokens, sequence, offset))
        if len(rows) == OUTPUT_ROWS:
            yield pa.record_batch(list(zip(*rows)), schema=schema)
            rows = []
    if rows:
        yield pa.record_batch(list(zip(*rows)), schema=schema)


def _packed(encoder: Broadcast, id_type: T.DataType, size: int, end_id: int):
    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type
        schema = pa.schema([("id", to_arrow_type(id_type)), ("start", pa.int64()), ("length", pa.int64()),
                            ("ids", pa.binary()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()),
                            ("offset", pa.int64())])
        packer = SequencePacker(size, TaskContext.get().partitionId() << 33)
        return _rows(_placed(batches, encoder.value, packer, end_id), schema)

    return of_task


def pack_documents(docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text",
                   sequence_tokens: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Pieces of all documents with their places in sequences of ``sequence_tokens`` tokens.

    One row for each piece: the document's id, ``start`` (its ids before the piece), ``length``, ``ids``
    (little-endian 32-bit numbers), ``doc_tokens`` (ids of the whole document, the end id included),
    ``sequence_id`` and ``offset`` in the sequence. Sequences have no gaps; a sequence that isn't full is to
    be padded at its end, at most one for each input split. Sequence numbers are unique, not consecutive.

    Null and empty texts are documents of the end id alone. Rows with a null or repeated id are packed like
    others. Other columns are left out. Reruns over the same files give the same sequences.
    """
    ship_package(docs.sparkSession)
    encoder = docs.sparkSession.sparkContext.broadcast(TextEncoder(tokenizer_path))
    id_type = docs.schema[id_column].dataType
    schema = (T.StructType().add("id", id_type).add("start", "long").add("length", "long").add("ids", "binary")
              .add("doc_tokens", "long").add("sequence_id", "long").add("offset", "long"))
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(_packed(encoder, id_type, sequence_tokens, end_id), schema).withColumnRenamed("id", id_column)


def packing_report(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """The pieces of all documents with a checksum in place of their ids."""
    return pack_documents(docs, tokenizer_path).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
