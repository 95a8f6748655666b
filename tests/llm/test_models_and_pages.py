"""Classifiers, embeddings, pages, conversations and the whole pipeline; rows are made up for these tests."""

import os
import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from starlens.llm import embeddings, extraction, page_trees, quality, quotations, toxicity
from starlens.llm.components import connected_components
from starlens.llm.factorization import FactorizationMachine, SparseRows


def test_components_match_union_find(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(200)] + [(500, i) for i in range(600, 700)]
    links += [(rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(150)] + [(7, 7), (None, 3)]
    parent = list(range(1400))

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        if a is not None:
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    frame = spark.createDataFrame(links, "a long, b long")
    got = {r.node: r.component for r in connected_components(frame, "a", "b").collect()}
    assert got == {x: root(x) for a, b in links if a is not None and a != b for x in (a, b)}
    assert connected_components(frame.limit(0), "a", "b").count() == 0


def test_pairwise_part_is_the_sum_over_pairs():
    model = FactorizationMachine(20, factors=3, seed=2)
    model.vectors *= 100
    ids, values = np.array([1, 5, 7, 12]), np.array([1.0, 0.5, 2.0, 1.0], np.float32)
    raw, _ = model._sums(SparseRows.of([(ids, values)]), np.zeros(4, int))
    pairs = sum(values[i] * values[j] * model.vectors[:, ids[i]] @ model.vectors[:, ids[j]]
                for i in range(4) for j in range(i))
    assert raw[0] == pytest.approx(pairs, rel=1e-4)


def test_quality_holds_on_unseen_labels(spark, small_dir):
    big = os.path.join(os.path.dirname(small_dir), "sf0.1")
    docs, labels = (spark.read.parquet(f"{big}/{t}.parquet") for t in ("documents", "labels"))
    unseen = quality.quality_report(docs, labels).where("held_out").join(labels, "doc_id").collect()
    right = {k: np.mean([r.predicted == k for r in unseen if r.quality == k]) for k in (0, 1)}
    assert right[1] > 0.98 and right[0] > 0.9


def test_toxicity_holds_on_unseen_labels(spark, small_dir):
    big = os.path.join(os.path.dirname(small_dir), "sf0.1")
    docs, labels = (spark.read.parquet(f"{big}/{t}.parquet") for t in ("documents", "labels"))
    seen = F.col("doc_id") % 4 != 0
    unseen = toxicity.toxicity_report(docs, labels.where(seen)).join(
        labels.where(~seen).withColumnRenamed("toxic", "label"), "doc_id").collect()
    caught = np.mean([r.toxic for r in unseen if r.label == 1])
    assert caught > 0.7 and np.mean([r.toxic for r in unseen if r.label == 0]) < 0.02


@pytest.mark.parametrize("labelled", [[], [(1, 1, 0)], [(1, 1, 0), (1, 0, 1), (2, 0, 1), (None, 1, 1), (3, None, None)]])
def test_classifiers_take_odd_rows(spark, labelled):
    labels = spark.createDataFrame(labelled, "doc_id long, quality int, toxic int")
    docs = spark.createDataFrame(
        [(1, "a b"), (1, "a b"), (2, None), (3, ""), (None, "x" * 300_000), (5, "é " * 50_000)], "doc_id long, text string")
    scores = quality.quality_report(docs.withColumn("score", F.lit("s")), labels).collect()
    assert len(scores) == 6 and all(0 <= r.score <= 1 for r in scores)
    assert toxicity.toxicity_report(docs, labels).count() == 6
    assert toxicity.drop_toxic(docs.withColumn("toxic", F.lit(3)), labels).columns == ["doc_id", "text", "toxic"]
    assert quality.quality_report(docs.limit(0), labels).count() == 0


def test_embedding_links_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK", 16)  # so that groups need several blocks
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((30, 24))
    near = np.concatenate([centres[:3].repeat(40, 0) + 0.12 * rng.standard_normal((120, 24)), centres,
                           centres[:2].repeat(10, 0), 5 * centres[:2]])
    rows = [(i, v.tolist()) for i, v in enumerate(near.astype(np.float32))]
    odd = [None, [], [0.0] * 24, [None] + [1.0] * 23, [float("nan")] * 24, [float("inf")] * 24, near[0].tolist()[:12]]
    frame = spark.createDataFrame(rows + [(1000 + i, v) for i, v in enumerate(odd)], "vec_id long, embedding array<float>")
    unit = np.array([r[1] for r in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95 - 1e-12
    np.fill_diagonal(linked, False)
    got = {r.vec_id: r for r in embeddings.embedding_components(frame.withColumn("n_links", F.lit("x"))).collect()}
    found = np.array([got[i].n_links for i in range(len(rows))])
    assert (found <= linked.sum(1)).all() and found.sum() >= 0.99 * linked.sum()
    component = np.arange(len(rows))
    for _ in range(len(rows)):
        component = np.minimum(component, np.where(linked, component[None, :], len(rows)).min(axis=1))
    assert [got[i].component_id for i in range(len(rows))] == component.tolist()
    assert all(got[1000 + i].n_links == 0 and got[1000 + i].kept for i in range(len(odd)))
    assert embeddings.embedding_components(frame.limit(0)).count() == 0


PAGE = """<!DOCTYPE html><html><head><title>{title}</title><style>p{{}}</style></head><body>
<header>Shop &amp; more</header><nav><ul><li><a href="/">Home {n}</a><li>Menu</ul></nav>
<div class="cookie-notice">We use cookies {n}</div><div class="box">Printed on recycled paper</div>
<div class="text"><h1>{title}</h1><p>First&nbsp;part <b>bo</b>ld {n}<p>x &lt; {n}
 second<br>line</div><aside>Also read {n}</aside><form><input>Mail</form>
<section id="comments"><p>Reader {n} says hello</section><script>var t="</p>";</script><footer>(c) {n}</footer></body></html>"""


def test_template_text_is_left_out(spark):
    pages = [(i, f"https://Site.example/{i}", PAGE.format(title=f"Story {i}", n=i)) for i in range(30)]
    pages += [(100, None, None), (101, "x", ""), (102, "https://other.example/", "<p>a<b>b</b><![x[ <p>c &amp; d"),
              (103, "https://other.example/", "<div>" * 5000 + "deep"), (104, "https://third.example", "plain " * 50_000)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("text", F.lit(1))
    got = {r.page_id: r for r in extraction.extract_main_text(frame).collect()}
    for i in range(30):
        assert got[i].text == f"Story {i} First part bold {i} x < {i} second line"
        assert got[i].n_chars == len(got[i].text)
    assert (got[100].text, got[101].text, got[103].text) == ("", "", "deep")
    assert got[102].text.startswith("ab") and got[104].n_chars == 299_999
    assert extraction.extract_main_text(frame.limit(0)).count() == 0


def page_texts(spark, pages):
    frame = spark.createDataFrame([(i, u, h) for i, (u, h) in enumerate(pages)], "page_id long, url string, html string")
    return [r.text for r in extraction.extract_main_text(frame).orderBy("page_id").collect()]


def page_text(spark, html):
    return page_texts(spark, [(None, html)])[0]


def test_text_after_deep_nesting_stays(spark):
    deep = "<div>" * 70 + "deep" + "</div>" * 70
    assert page_text(spark, f"<div><article><p>first</p>{deep}<p>last</p></article></div><p>outside") == "first deep last"


def test_text_decides_what_the_article_is(spark):
    story = "<p>The story goes on and on.</p><p>It ends.</p>"
    assert page_text(spark, f"<article>Teaser</article><div>{story}</div>") == "Teaser The story goes on and on. It ends."
    inside = '<div class="share-price">12.50</div><p class="reply">They replied.</p><div class="share-buttons">Share</div>'
    assert page_text(spark, f"<article>{story}{inside}</article><div>More</div>") == "The story goes on and on. It ends. 12.50 They replied."


def test_small_hosts_have_templates(spark):
    page = "<title>Story {0}</title><div><p>Printed on recycled paper</p></div><div><p>Text {0} of this page</p>{1}</div>"
    pages = [("https://small.example/", page.format(i, "<p>more</p>" * (i % 2))) for i in range(5)]
    assert page_texts(spark, pages) == [f"Text {i} of this page" + " more" * (i % 2) for i in range(5)]


def test_very_long_pages_are_aligned_in_one_pass():
    paragraphs = lambda n, every: "".join(f"<h2>{i}</h2>" if i % every == 0 else f"<p>{i}</p>" for i in range(n))
    page = page_trees.parse_page(paragraphs(20_000, 7))
    model = ",".join(map(page_trees.outline, page_trees.parse_page(paragraphs(20_000, 5)).root.children))
    start = time.process_time()
    page_trees.align(page.root, page_trees.read_outline(model))
    assert time.process_time() - start < 10
    numbers = [n.number for n in page.root.children if n.number >= 0]
    assert len(numbers) > 10_000 and numbers == sorted(set(numbers))


@pytest.mark.parametrize("n", [5, 600])
def test_pages_of_any_length_are_matched_alike(n):
    page = page_trees.parse_page("<h2>Head</h2>" + "<p>text</p>" * n)
    page_trees.align(page.root, page_trees.read_outline(",".join(["p"] * n + ["h2"])))
    assert [node.number for node in page.root.children] == [-1, *range(1, n + 1)]


@pytest.mark.parametrize("page", [
    '<body class="home no-sidebar"><div class="menu">Menu</div><p>The story</p></body>',
    '<body><article class="post category-social"><p>The story</p><div class="share">Share</div></article></body>',
    '<body><form id="page"><nav>Menu</nav><article><p>The story</p></article><div class="sidebar">More</div></form></body>',
    '<body><form id="page"><nav>Menu</nav><div><p>The story</p></div><div class="sidebar">More</div></form></body>',
    '<body><div><p>The story</p></div><div id="comments"><article>Hi</article></div></body>',
])
def test_names_do_not_hide_the_article(spark, page):
    assert page_text(spark, page) == "The story"


def test_replies_follow_their_quotes(spark):
    rows = [
        (1, 0, "Where is the key?\nI need it."), (1, 1, "No idea."),
        (1, 2, "On Monday Kim wrote:\n> Where is  the KEY?\n> I need it.\nUnder the mat."),
        (1, 3, "> > I need it.\n> Under the mat.\n\nFound it"), (1, 4, "> never written\nHm"),
        (2, 0, None), (2, 1, "> I need it.\nother talk"), (None, 0, "lost"), (1, 1, "No idea."),
    ]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, text string").withColumn("reply_root", F.lit("x"))
    got = {(r.conv_id, r.turn): r for r in quotations.thread_messages(frame).collect()}
    assert quotations.thread_messages(frame).count() == len(rows)
    assert got[1, 2].text == "Under the mat." and got[1, 2].reply_to == 0
    assert got[1, 3].text == "Found it" and (got[1, 3].reply_to, got[1, 3].reply_root, got[1, 3].reply_depth) == (2, 0, 2)
    assert got[1, 4].reply_to is None and got[1, 4].text == "> never written\nHm"
    assert got[2, 1].reply_to is None and got[2, 0].text is None and got[None, 0].text == "lost"
    assert quotations.thread_messages(frame.limit(0)).count() == 0


def test_long_reply_chains_keep_rows_of_fixed_size(spark):
    # Made-up messages, each quoting the one before.
    rows = [(1, i, f"> message {i - 1}\nmessage {i}" if i else "message 0") for i in range(300)]
    threads = quotations.thread_messages(spark.createDataFrame(rows, "conv_id long, turn long, text string"))
    assert not any(kind.startswith("array") for _, kind in threads.dtypes)
    assert {(r.turn, r.reply_to, r.reply_root, r.reply_depth) for r in threads.collect()} == {
        (i, i - 1 if i else None, 0, i) for i in range(300)}


def test_only_quotes_of_earlier_messages_are_removed(spark):
    # Made-up messages: a console session, a quote from elsewhere, and replies that branch.
    rows = [(1, 0, "How do I print?\nThank you"), (1, 1, '> How do  I print?\n>\n\nSo:\n>>> print("hi")\n> said nobody here'),
            (1, 2, "X wrote:\n> Thank you\n\nWelcome"), (1, 3, "X wrote:\n> Not in here\n\nRight"), (2, 0, "> Thank you")]
    threads = spark.createDataFrame(rows, "conv_id long, turn long, text string")
    got = {(r.conv_id, r.turn): (r.text, r.reply_to) for r in quotations.thread_messages(threads).collect()}
    assert got == {(1, 0): (rows[0][2], None), (1, 1): ('So:\n>>> print("hi")\n> said nobody here', 0), (1, 2): ("Welcome", 0),
                   (1, 3): (rows[3][2], None), (2, 0): ("> Thank you", None)}


def test_replies_to_missing_messages_join_the_next_quoted_one(spark):
    # Made-up messages; the text of the second is lost.
    rows = [(1, 0, "Where is the key?"), (1, 1, None), (1, 2, "> > Where is the key?\n> Under the mat.\nThanks")]
    threads = quotations.thread_messages(spark.createDataFrame(rows, "conv_id long, turn long, text string"))
    assert {r.turn: r.reply_to for r in threads.collect()} == {0: None, 1: None, 2: 0}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_pipeline_keeps_the_columns_of_documents(spark, small_dir, folder):
    import corpus_pipeline
    tables = os.path.join(os.path.dirname(small_dir), folder)
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, tables)
        assert after.columns == docs.columns and 0 < after.count() <= docs.count()
    mixed = corpus_pipeline.run(spark, tables)
    assert set(docs.columns) < set(mixed.columns) and mixed.count() > 0
