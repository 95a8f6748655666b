"""Malformed and unusual markup, made up for these tests."""

import pandas as pd
import pytest
from starlens.operators import pages
from starlens.operators.pages import extract_jsonld_offers, extract_jsonld_products

ALL = frozenset(["lines", "links", "product", "stars"])


def products(spark, script):
    html = f'<script type="application/ld+json">{script}</script>'
    page = spark.createDataFrame([(1, "product", "https://s/p1/", html)], "page_id long, kind string, product_url string, html string")
    return ([tuple(r)[2:] for r in extract_jsonld_products(page).orderBy("pos").collect()],
            [tuple(r)[1:] for r in extract_jsonld_offers(page).orderBy("item_pos", "pos").collect()])


def test_numbers_keep_their_written_form(spark):
    found, offers = products(spark, '{"@type": "Product", "sku": 4.10, "mpn": 1e5, "brand": 7, "offers": {"sku": 0}}')
    assert found == [(None, "4.10", "1e5", "0")]
    assert offers == [(0, 0, "0", None, None, None)]


def test_products_are_found_in_lists_and_graphs(spark):
    found, _ = products(spark, """[{"@type": "Offer", "sku": "no"}, [[{"type": ["Thing", "Product"], "sku": " a  b "}]], 3,
        {"@type": "Product", "sku": "no", "@graph": [{"@type": "Product", "brand": {"name": "B"}}, {"@graph": []}]},
        {"@type": "Product", "@graph": {}, "brand": "C", "offers": [{"sku": "listed"}]}]""")
    assert found == [(None, "a b", None, None), ("B", None, None, None), ("C", None, None, None)]
    assert products(spark, '{"@type": "Product", "sku": "cut off"') == ([], [])


def test_offers_have_prices_where_these_are_numbers(spark):
    prices = ['1299.00', '"1299.00"', '" 15 "', '"1 299"', '"1,5"', '"01"', 'true', 'null', '{}', '-2e1', '"NaN"']
    listed = ", ".join(f'{{"price": {p}, "priceCurrency": " UAH", "availability": ""}}' for p in prices)
    _, offers = products(spark, f'{{"@type": "Product", "offers": ["x", {listed}, {{"price": 1, "price": 2, "sku": ["s"]}}]}}')
    assert [o[3] for o in offers] == [1299.0, 1299.0, 15.0, None, None, None, None, None, None, -20.0, None, 2.0]
    assert offers[0] == (0, 0, None, 1299.0, "UAH", None) and offers[-1][1:3] == (11, None)


def test_few_pages_are_parsed_at_once():
    batches = [pd.DataFrame({"page_id": range(n)}) for n in (10_000, 0, 30)]
    pieces = list(pages.in_pieces(iter(batches)))
    assert max(map(len, pieces)) == pages.PARSED_AT_ONCE <= 100
    assert [i for p in pieces for i in p["page_id"]] == [*range(10_000), *range(30)]
