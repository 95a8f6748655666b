"""Conversation repair, lexical search and packing against plain Python, on rows made up for these tests."""

import hashlib
import math
import os
import re
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from tokenizers import Tokenizer

from starlens.llm import lexical_search, packing, turn_repair

# ---------------------------------------------------------------- conversation repair

TURNS = "conv_id long, turn int, role string, text string, audit string"
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}


def all_edits(letters, last="", done=0, most=9):
    """Every way to edit a conversation that costs at most ``most``, as (cost, audit)."""
    if done == len(letters) and last in ("", "a"):
        yield 0, ""
    for new in set(NEXT[last]) - {"s"}:
        if most >= 2:
            yield from ((c + 2, "I" + a) for c, a in all_edits(letters, new, done, most - 2))
    if done == len(letters):
        return
    role, fault = divmod(turn_repair.LETTERS.index(letters[done]), 4)
    initial, extra = "sua-"[role], fault == 1
    options = [(last, 3, "D")]
    if fault < 2:
        options += [(new, extra + 2 * (new != initial), "K" if new == initial else "R")
                    for new in NEXT[last] if new == initial or new != "s"]
    for new, cost, edit in options:
        if cost <= most:
            yield from ((c + cost, edit + a) for c, a in all_edits(letters, new, done + 1, most - cost))


@pytest.mark.parametrize("length", [0, 1, 2, 3])
def test_edits_are_the_cheapest_of_all(length):
    for letters in map("".join, product("ABEFGIJMN", repeat=length)):
        assert turn_repair.cheapest_edits(letters) == min(all_edits(letters)), letters


def test_long_conversations_are_searched_in_parts(monkeypatch):
    rng = np.random.default_rng(5)
    conversations = ["".join(rng.choice(list("AEEEIIIFJGM"), n)) for n in (5, 23, 40, 61)]
    whole = [turn_repair.best_edits(c) for c in conversations]
    monkeypatch.setattr(turn_repair, "PART_TURNS", 7)
    assert [turn_repair.best_edits(c) for c in conversations] == whole


def test_conversations_are_repaired(spark):
    rows = [
        (1, 0, "system", "Be kind.", ""), (1, 1, "user", "Hello?", ""), (1, 2, "assistant", "Hello!", ""),  # right as it is
        (2, 0, "user", "One.", "x"), (2, 1, "user", "Two.", "x"), (2, 1, "user", "Two.", "x"), (2, 5, "assistant", "cut", "x"),
        (3, None, None, None, None), (3, None, "user", " \t", None),
        (None, 4, "assistant", "Anyone?", ""),
    ]
    report = {r.conv_id: r for r in turn_repair.repair_report(spark.createDataFrame(rows, TURNS)).collect()}
    sha = lambda *turns: hashlib.sha256("\n".join(turns).encode()).hexdigest()
    assert tuple(report[1])[1:] == (0, 0, 0, 0, 0, 0, "KKK", sha("system:Be kind.", "user:Hello?", "assistant:Hello!"))
    cost, audit = min(all_edits("EEHJ"))
    assert tuple(report[2])[1:8] == (3, 0, 1, 1, 2, cost, audit)
    assert tuple(report[3])[1:] == (0, 2, 0, 0, 1, 6, "DD", sha())
    assert tuple(report[None])[1:] == (0, 0, 0, 0, 0, 2, "IK", sha("user:", "assistant:Anyone?"))
    empty = turn_repair.repair_report(spark.createDataFrame([], TURNS))
    assert empty.count() == 0


# ---------------------------------------------------------------- lexical search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return Counter(TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))


def ranked(docs, items, top):
    held = [(i, t, sum(t.values())) for i, t in ((i, terms(t)) for i, t in docs) if t]
    total, df = sum(n for *_, n in held), Counter(w for _, t, _ in held for w in t)
    found = set()
    for item, text in items:
        scores = []
        for i, tf, n in held:
            m = 75 + 25 * n * len(held) // total
            scores.append((-sum(k * math.floor(1000 * math.log((2 * len(held) + 2) / (2 * df[w] + 1)))
                                * (10**9 * tf[w] // (1000 * tf[w] + 12 * m)) for w, k in terms(text).items()), i))
        listed = sorted(s for s in scores if s[0] < 0 and s[1] is not None)[:top]
        found |= {(item, rank, i, -score) for rank, (score, i) in enumerate(listed, 1)}
    return found


@pytest.mark.parametrize("sizes", [{}, {"LEAF_DOCUMENTS": 2, "SEARCH_CHARS": 30, "SCAN_CHARS": 60}])
def test_search_equals_scoring_every_document(spark, monkeypatch, sizes):
    for name, value in sizes.items():
        monkeypatch.setattr(lexical_search, name, value)
    rng = np.random.default_rng(1)
    words = ["red", "Blue", "GREEN", "élan", "7", "straße", "it's", "x_y", "the", "the"]
    docs = [(i, " ".join(rng.choice(words, rng.integers(1, 30)))) for i in range(120)]
    docs += [(200, "red red"), (201, "red red"), (202, None), (203, ""), (204, "?!"), (205, "blue " * 20_000)]
    items = [(1, "Red blue"), (2, "the the ÉLAN élan"), (3, None), (4, "unheard of"), (5, "x it s 7"), (None, "green")]
    found = lexical_search.rank_documents(
        spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
        spark.createDataFrame(items + items[:1], "item_id int, text string"), top=7)
    assert {tuple(r) for r in found.collect()} == ranked(docs, items, 7)


def test_search_without_documents_or_queries(spark):
    docs, items = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id int, text string")
    assert lexical_search.rank_documents(docs, items).count() == 0
    assert lexical_search.rank_documents(docs, items.where("false")).count() == 0


# ---------------------------------------------------------------- packing

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
needs_tokenizer = pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="no tokenizer files")
ODD_TEXTS = ["a  b", "a \n b", " \t x", "x\x1cy !\x1cz", "  a b　 c ", "it's  'll.'s", "<|endoftext|> a", "", "   ", None,
             "a  b!  \n\n", "x—. ²!?'s _a_.b", "word, " * 3000]


@needs_tokenizer
def test_pieces_have_the_ids_of_whole_texts():
    tokenizer = Tokenizer.from_file(TOKENIZER)
    tokenizer.encode_special_tokens = True
    for text, ids in zip(ODD_TEXTS, packing.TextEncoder(TOKENIZER).encode(ODD_TEXTS), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids, text


@needs_tokenizer
def test_new_pieces_are_encoded_together():
    inputs = []

    class Counting:
        def encode_batch_fast(self, texts, **options):
            inputs.extend(texts)
            return tokenizer.encode_batch_fast(texts, **options)

    encoder = packing.TextEncoder(TOKENIZER)
    list(encoder.encode(["start"]))
    tokenizer, encoder.tokenizer = encoder.tokenizer, Counting()
    between = packing.BETWEEN
    texts = [" ".join(f"word{i}," for i in range(1000)), f"{between}a{between}{between} \0", "\0", "\0 \0\0 b\0"]
    plain = Tokenizer.from_file(TOKENIZER)
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids, text
    assert len(inputs) <= 12


def test_closest_fill_equals_trying_every_choice():
    rng = np.random.default_rng(2)
    for _ in range(200):
        waiting = Counter(rng.integers(1, 20, rng.integers(0, 6)).tolist())
        room = int(rng.integers(0, 40))
        sums = {sum(n * length for n, length in zip(chosen, waiting, strict=True))
                for chosen in product(*(range(c + 1) for c in waiting.values()))}
        taken = packing.closest_fill(waiting, sorted(waiting, reverse=True), room)
        assert sum(k * v for k, v in taken.items()) == max(s for s in sums if s <= room)
        assert all(waiting[k] >= v for k, v in taken.items())


@needs_tokenizer
def test_packing_keeps_every_token_once(spark):
    texts = ODD_TEXTS + [f"text {i} " * (i % 90) for i in range(400)] + ["same text here " * 70] * 200
    docs = spark.createDataFrame([(i if i else None, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, start long")
    rows = packing.pack_documents(docs.coalesce(2), TOKENIZER, sequence_tokens=256).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append((r.start, r.ids))
        sequences[r.sequence_id].append((r.offset, r.length))
        assert len(r.ids) == 4 * r.length > 0
    expected = [ids + bytes(4) for ids in packing.TextEncoder(TOKENIZER).encode(texts)]
    for i, ids in enumerate(expected):
        assert b"".join(p for _, p in sorted(pieces[i or None])) == ids
    for places in sequences.values():
        assert [o for o, _ in sorted(places)] == np.cumsum([0] + [n for _, n in sorted(places)])[:-1].tolist()
    lengths = sorted(sum(n for _, n in places) for places in sequences.values())
    assert lengths[-1] == 256 and sum(n < 256 for n in lengths) <= 2


@needs_tokenizer
def test_packing_nothing(spark):
    assert packing.packing_report(spark.createDataFrame([], "doc_id long, text string"), TOKENIZER).count() == 0
