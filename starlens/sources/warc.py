"""Pages from web archives: WARC files, plain or with each record compressed on its own.

Large files are read in splits, each by its own task. A split has the records that begin in it; its reader
looks for the first one and then goes from record to record by their lengths. After a damaged record it
looks for the next one that begins properly.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.session import ship_package

SPLIT_BYTES = 64 << 20
READ_BYTES = 1 << 20

RECORDS = "file string, at bigint, fields map<string,string>, content binary, problem string"
RECORDS_ARROW = pa.schema([("file", pa.string()), ("at", pa.int64()), ("fields", pa.map_(pa.string(), pa.string())),
                           ("content", pa.binary()), ("problem", pa.string())])

VERSION_LINE = b"WARC/1."
COMPRESSED = b"\x1f\x8b\x08"
BLANK_LINE = b"\r\n\r\n"


class Damaged(ValueError):
    """A record that can't be read."""


def _opened(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path.removeprefix("file:") if path.startswith("file:/") else path)


def file_splits(path: str, split_bytes: int = SPLIT_BYTES) -> list[tuple[str, int, int]]:
    """(file, start, end) of all parts of the archive files at ``path``, a file or a folder.

    Files with names that start with ``_`` or ``.`` are left out, as elsewhere in Spark.
    """
    system, inside = _opened(path)
    found = system.get_file_info(inside)
    files = [found] if found.is_file else system.get_file_info(fs.FileSelector(inside, recursive=True))
    prefix = path[:path.index("://") + 3] if "://" in path else ""
    return [(prefix + f.path, start, min(start + split_bytes, f.size)) for f in files
            if f.is_file and f.base_name[:1] not in ("_", ".") for start in range(0, f.size, split_bytes)]


def _find(file: pa.NativeFile, mark: bytes, start: int, end: int) -> int | None:
    """Position of the next ``mark`` that begins from ``start`` on and before ``end``."""
    while start < end:
        file.seek(start)
        block = file.read(READ_BYTES + len(mark))
        at = block.find(mark)
        if at >= 0:
            return start + at if start + at < end else None
        start += READ_BYTES
    return None


def _header(data: bytes, at: int = 0) -> tuple[dict[str, str], int] | None:
    """Fields of the record at ``at``, names in lower case, and where its content begins."""
    end = data.find(BLANK_LINE, at)
    if end < 0:
        return None
    lines = data[at:end].decode("utf-8", "replace").split("\r\n")
    fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines[1:])}
    if not lines[0].startswith(VERSION_LINE.decode()) or not fields.get("content-length", "").isdigit():
        raise Damaged("no valid header")
    return fields, end + len(BLANK_LINE)


def _plain_record(file: pa.NativeFile, at: int) -> tuple[list[tuple[dict, bytes]], int]:
    file.seek(at)
    data = b""
    while (found := _header(data)) is None:
        more = file.read(READ_BYTES)
        if not more:
            raise Damaged("no end of header")
        data += more
    fields, begin = found
    end = begin + int(fields["content-length"])
    if len(data) < end + 4:
        data += file.read(end + 4 - len(data))
    if data[end:end + 4] != BLANK_LINE:
        raise Damaged("length is wrong")
    return [(fields, data[begin:end])], at + end + 4


def _compressed_records(file: pa.NativeFile, at: int) -> tuple[list[tuple[dict, bytes]], int]:
    """Records of one compressed part. There should be one; a file compressed as a whole has them all."""
    file.seek(at)
    unpack, parts, read = zlib.decompressobj(31), [], 0
    while not unpack.eof:
        block = file.read(READ_BYTES)
        if not block:
            raise Damaged("compressed data ends early")
        read += len(block)
        try:
            parts.append(unpack.decompress(block))
        except zlib.error as error:
            raise Damaged("compressed data is broken") from error
    reader, records, place = pa.BufferReader(b"".join(parts)), [], 0
    while place < reader.size():
        found, place = _plain_record(reader, place)
        records += found
    return records, at + read - len(unpack.unused_data)


def records_of(path: str, start: int, end: int) -> Iterator[tuple]:
    """Records that begin in a split, as rows of ``RECORDS``; a damaged one has a ``problem`` and no content."""
    system, inside = _opened(path)
    with system.open_input_file(inside) as file:
        compressed = file.read(len(COMPRESSED)) == COMPRESSED
        mark, read = (COMPRESSED, _compressed_records) if compressed else (VERSION_LINE, _plain_record)
        at, certain = start, start == 0
        while at < end:
            if not certain:
                at = _find(file, mark, at, end)
                if at is None:
                    return
            try:
                records, after = read(file, at)
                yield from ((path, at, list(fields.items()), content, None) for fields, content in records)
                at, certain = after, True
            except Damaged as damage:
                # Only where a record had to begin is this one; elsewhere the mark was part of some content.
                if certain:
                    yield path, at, [], None, str(damage)
                at, certain = at + 1, False


def _read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for split in zip(*(column.to_pylist() for column in batch.columns)):
            rows, size = [], 0
            for row in records_of(*split):
                rows.append(row)
                size += len(row[3] or b"")
                if size > 4 * READ_BYTES:
                    yield pa.record_batch(list(zip(*rows)), schema=RECORDS_ARROW)
                    rows, size = [], 0
            if rows:
                yield pa.record_batch(list(zip(*rows)), schema=RECORDS_ARROW)


def read_warc(spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """All records of the archive files at ``path``, which every executor must reach.

    ``fields`` are those of the record's header, with names in lower case. ``problem`` says why a damaged
    record at byte ``at`` of its file couldn't be read.
    """
    ship_package(spark)
    splits = file_splits(path, split_bytes)
    rows = spark.createDataFrame(splits, "path string, start bigint, end bigint").repartition(max(1, len(splits)))
    return rows.mapInArrow(_read_splits, RECORDS)


def warc_pages(records: DataFrame, id_field: str = "page-id") -> DataFrame:
    """A page for each response among the records: ``page_id``, ``page_url``, ``fetched_at`` (UTC) and ``html``.

    The id comes from a header field that the archive's writer has added; without one it is NULL.
    """
    field = lambda name: F.try_element_at("fields", F.lit(name))
    answer = F.col("content").cast("string")
    body = F.substring(answer, F.instr(answer, "\r\n\r\n") + 4, F.length(answer))
    return records.where(F.lower(field("warc-type")) == "response").select(
        field(id_field).try_cast("bigint").alias("page_id"),
        F.regexp_replace(field("warc-target-uri"), "^<|>$", "").alias("page_url"),
        F.regexp_replace(field("warc-date"), "Z$", "").try_cast("timestamp_ntz").alias("fetched_at"), body.alias("html"))
