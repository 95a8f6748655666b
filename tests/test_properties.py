"""Column expressions against plain Python on random strings (Unicode spaces included)."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starlens.functions.text import collapse_ws, is_blank, strip_ws
from starlens.functions.urls import canonical_product_url, source_product_id
from starlens.operators.pages import rating_from_style

SPACES = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0        　"
ALPHABET = SPACES + "abcXYZ019/?p.%:-()Привіт"
TEXTS = st.lists(st.text(alphabet=ALPHABET, max_size=30), min_size=20, max_size=60)


@settings(max_examples=5, deadline=None)
@given(TEXTS)
def test_white_space_rules_match_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(collapse_ws("t").alias("c"), strip_ws("t").alias("s"), is_blank("t").alias("b")).collect()
    for t, r in zip(texts, got):
        assert r.c == " ".join(t.split())
        assert r.s == t.strip()
        assert r.b == (t.strip() == "")


@settings(max_examples=5, deadline=None)
@given(TEXTS)
def test_url_rules_match_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(canonical_product_url("t").alias("u"),
                    source_product_id(canonical_product_url("t")).alias("i")).collect()
    for t, r in zip(texts, got):
        canon = t.split("?")[0].rstrip("/") + "/"
        m = re.search(r"/p([0-9]+)/", canon)
        assert r.u == canon
        assert r.i == (m.group(1) if m else None)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["width:", "max-width: ", "WIDTH : calc(", "height:", ""]),
                          st.floats(min_value=0, max_value=250, allow_nan=False).map(lambda x: round(x, 2)),
                          st.sampled_from(["%", "px", "% - 2px)", ""])), min_size=20, max_size=40))
def test_star_widths_match_python(spark, parts):
    styles = [f"{a}{n}{b}" for a, n, b in parts]
    got = [r.v for r in spark.createDataFrame([(s,) for s in styles], "s string")
           .select(rating_from_style(F.col("s")).alias("v")).collect()]
    for s, v in zip(styles, got):
        m = re.search(r"width:(?:calc\()?(\d+(?:\.\d+)?)%?", s.replace(" ", "").lower())
        expected = None if not m else max(1, min(5, int(round(5.0 * float(m.group(1)) / 100.0))))
        assert v == expected, s
