"""Round trips: known rows rendered as pages (or files) and read back by the extraction jobs.

All products, reviews and pages here are made up for the tests.
"""

import datetime
import html
import json
import os
import tempfile

from pyspark.sql import functions as F

from starlens.operators import pages as P

PRODUCTS = [
    # (page_id, title, description, specs, jsonld, expected brand, expected sku, unclosed tail)
    (1, "Kivo K5  Black", "Гарний   звук", [("Бренд", "Kivo"), ("Артикул", "KI-1")],
     {"@type": "Product", "brand": {"@type": "Brand", "name": "KivoLD"}, "sku": "KI-LD"}, "KivoLD", "KI-LD", False),
    (2, "Zelta X", "Опис", [("Вага", "250 г")],
     {"@graph": [{"@type": "BreadcrumbList"}, {"@type": ["Product"], "brand": "Zelta", "mpn": "ZE-1"}]},
     "Zelta", "ZE-1", True),
    (3, "Lumo Mini", None, [("Бренд", "LumoSpec"), ("Модель", "LU-9")], "{broken json", "LumoSpec", "LU-9", True),
    (4, "Orbeon Pro", "Text & more", [], [{"@type": "Organization"}, {"type": "Product", "sku": 80387}],
     "Orbeon", "80387", False),
]


def _product_html(title, desc, specs, jsonld, unclosed):
    ld = jsonld if isinstance(jsonld, str) else json.dumps(jsonld, ensure_ascii=False)
    rows = "".join(f"<tr><td>{html.escape(k)}</td><td>{html.escape(v)}</td></tr>" for k, v in specs)
    desc_html = f'<div data-testid="product-description"><p>{html.escape(desc)}</p></div>' if desc else ""
    tail = "<div><p>unclosed <b>markup<footer>end</footer>" if unclosed else "<footer>end</footer>"
    return (f'<html><head><script type="application/ld+json">{ld}</script></head><body>'
            f"<h1> {html.escape(title)} </h1>{desc_html}<table>{rows}</table>{tail}</body></html>")


REVIEWS = [
    # (page_id, [(date_text, body, pros, cons, width style, expected stars)])
    (10, [("5 травня 2024", "Добре", "Екран", "Ціна", "width: 80%", 4),
          (None, "Погано", None, None, "width: calc(40% - 2px)", 2),
          ("1 січня 2023", None, "Легкий", None, "max-width:100%", 5)]),
    (11, [("3 березня 2022", "Нормально", None, "Шум", "WIDTH: 60PX", 3)]),
]


def _review_html(items):
    blocks = []
    for date, body, pros, cons, style, _ in items:
        parts = ["<p>Відгук від покупця.</p>", "<p>Колір: Black</p>"]
        if date:
            parts.append(f"<p>{date}</p>")
        if body:
            parts.append(f"<p>{html.escape(body)}</p>")
        if pros:
            parts.append(f"<p>Переваги:</p><p>{html.escape(pros)}</p>")
        if cons:
            parts.append(f"<p>Недоліки:</p><p>{html.escape(cons)}</p>")
        parts.append("<p>Відповісти</p>")
        blocks.append(f'<div class="comment"><rz-comment-rating><div data-testid="stars-rating" style="{style}">'
                      f'</div></rz-comment-rating>{"".join(parts)}</div>')
    return f"<html><body><h1>Відгуки</h1>{''.join(blocks)}</body></html>"


def _pages(spark):
    ts = datetime.datetime(2025, 1, 1)
    rows = [(pid, 1, "product", f"https://shop.test/x/p{pid}/", f"https://shop.test/x/p{pid}/", 0, None, ts,
             _product_html(t, d, s, j, u)) for pid, t, d, s, j, _, _, u in PRODUCTS]
    rows += [(pid, 1, "reviews", "https://shop.test/x/p1/", f"https://shop.test/x/p1/comments/page={pid}/", 1, None, ts,
              _review_html(items)) for pid, items in REVIEWS]
    return spark.createDataFrame(rows, "page_id long, batch_id long, kind string, product_url string, page_url string, "
                                       "page_seq int, category_id long, fetched_at timestamp_ntz, html string")


def test_product_pages_round_trip(spark):
    pages = _pages(spark)
    td = {r.page_id: r for r in P.extract_title_description(pages).collect()}
    ident = {r.page_id: r for r in P.resolve_product_identity(pages).collect()}
    specs = {r.page_id: r.specs for r in P.extract_product_specs(pages).collect()}
    for pid, title, desc, spec_pairs, _, brand, sku, _ in PRODUCTS:
        assert td[pid].title == " ".join(title.split())
        assert td[pid].description_text == (" ".join(desc.split()) if desc else None)
        assert (ident[pid].brand, ident[pid].sku) == (brand, sku)
        assert specs[pid] == (dict(spec_pairs) if spec_pairs else None)
        assert ident[pid].source_product_id == str(pid)


def test_review_pages_round_trip(spark):
    rows = P.align_ratings(_pages(spark)).collect()
    got = sorted((r.page_id, r.kept_pos, r.date_text, r.text, r.pros, r.cons, r.rating) for r in rows)
    expected = []
    for pid, items in REVIEWS:
        for i, (date, body, pros, cons, _, stars) in enumerate(items):
            # The body is the first plain line, so a date printed before the text is taken as the body.
            expected.append((pid, i, date, date or body or pros or cons, pros, cons, stars))
    assert got == sorted(expected)
    assert {r.source_url for r in rows} == {"https://shop.test/x/p1/comments/"}


def test_category_links_round_trip(spark):
    hrefs = ["/ua/a/p1/", "/ua/a/p1/comments/", "https://shop.test/b/p2?x=1", "/promo/", "/ua/a/p1/", "/ua/p3/?a=1&amp;b=2"]
    body = "".join(f'<a href="{h}">x</a>' for h in hrefs) + "<a>no href</a><a href=''>empty</a>"
    ts = datetime.datetime(2025, 1, 1)
    pages = spark.createDataFrame([(1, 1, "category", None, "https://shop.test/c/", 1, 5, ts, f"<html>{body}")],
                                  "page_id long, batch_id long, kind string, product_url string, page_url string, "
                                  "page_seq int, category_id long, fetched_at timestamp_ntz, html string")
    got = [r.href for r in P.extract_category_links(pages).orderBy("pos").collect()]
    assert got == ["/ua/a/p1/", "/ua/a/p1/comments/", "https://shop.test/b/p2?x=1", "/promo/", "/ua/a/p1/", "/ua/p3/?a=1&b=2"]


def test_saved_html_files_read_back(spark):
    from starlens.sources.pages import read_saved_html
    folder = tempfile.mkdtemp(prefix="saved-pages-")
    texts = {"a.html": "<html><h1>Перша</h1></html>", "b.html": "<html><h1>Друга</h1></html>"}
    for name, text in texts.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write(text)
    with open(os.path.join(folder, "notes.txt"), "w", encoding="utf-8") as fh:
        fh.write("not a page")
    rows = read_saved_html(spark, folder).collect()
    assert sorted((os.path.basename(r.page_path), r.html) for r in rows) == sorted(texts.items())
    assert len({r.page_id for r in rows}) == 2
