"""Web archives made up for these tests: split, compressed and damaged ones."""

import datetime
import gzip

import pytest

from starlens.sources import warc

# A page that holds what looks like another record.
PAGES = [f"<p>сторінка {i}</p>\r\n\n  " + "x" * (i * 37 % 400) for i in range(60)] + ["", "a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\nb"]


def record(kind, content, *fields):
    head = ["WARC/1.1", f"WARC-Type: {kind}", *fields, f"content-length:{len(content)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + content + b"\r\n\r\n"


def records():
    yield record("warcinfo", b"software: none")
    for i, page in enumerate(PAGES):
        yield record("request", b"GET / HTTP/1.1\r\n\r\n")
        yield record("response", b"HTTP/1.1 200 OK\r\nServer: s\r\n\r\n" + page.encode(), f"WARC-Target-URI: <https://s/p{i}/>",
                     f"WARC-Date: 2025-01-02T03:04:05.{i:06}Z", f"Page-Id: {i}")


EXPECTED = [(i, f"https://s/p{i}/", datetime.datetime(2025, 1, 2, 3, 4, 5, i), page) for i, page in enumerate(PAGES)]


def pages(spark, folder, split_bytes):
    found = warc.read_warc(spark, str(folder), split_bytes)
    return sorted(tuple(r) for r in warc.warc_pages(found).collect()), [r.problem for r in found.where("problem IS NOT NULL").collect()]


@pytest.mark.parametrize("split_bytes", [2000, 1 << 20])
def test_every_page_comes_back_once(spark, tmp_path, split_bytes):
    parts = list(records())
    (tmp_path / "a.warc").write_bytes(b"".join(parts[:50]))
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, parts[50:90])))
    (tmp_path / "whole.warc.gz").write_bytes(gzip.compress(b"".join(parts[90:])))
    (tmp_path / "_SUCCESS").write_bytes(b"")
    assert pages(spark, tmp_path, split_bytes) == (EXPECTED, [])
    assert (len(warc.file_splits(str(tmp_path), split_bytes)) > 5) == (split_bytes == 2000)


@pytest.mark.parametrize("packed", [bytes, gzip.compress])
def test_records_after_a_damaged_one_are_read(spark, tmp_path, packed):
    parts = [packed(r) for r in records()]
    broken = parts[6]  # the response of the third page
    parts[6] = broken[:len(broken) // 2] + broken[len(broken) // 2 + 9:]
    (tmp_path / "a.warc").write_bytes(b"".join(parts))
    found, problems = pages(spark, tmp_path, 1 << 20)
    assert found == EXPECTED[:2] + EXPECTED[3:] and len(problems) == 1


def test_empty_archive(spark, tmp_path):
    assert pages(spark, tmp_path, 100) == ([], [])
