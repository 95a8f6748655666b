"""Licence notices in documents, found by the Dice coefficient over word bigrams.

Texts are normalised (lower case, letters and digits only), and every window of their words is compared with
licence templates, whatever stands around it. With ``a`` and ``b`` bigrams the coefficient is at most
``2 min(a, b) / (a + b)``, so only windows of a similar size that hold enough of a template's bigrams are measured.

The same bound limits how many of a template's bigrams a match can lack. Each template therefore has a
few words of which every match holds one, and texts with none of them are passed over unsplit.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable
from functools import reduce
from math import ceil
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlens.llm.license_templates import TEMPLATES

MIN_DICE = 0.8

def template_bigrams(notice: str) -> Counter:
    words = re.sub(r"[^a-z0-9]+", " ", notice.lower()).split()
    return Counter(map(" ".join, zip(words, words[1:], strict=False)))


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _bigrams(plain: Column) -> Column:
    """Word pairs of a normalised text, each with its place."""
    return _bound(F.split(plain, " "), lambda words: F.transform(
        F.zip_with(F.slice(words, 1, F.size(words) - 1), F.slice(words, 2, F.size(words) - 1),
                   lambda a, b: F.concat_ws(" ", a, b)),
        lambda pair, at: F.struct(at.alias("at"), pair.alias("words"))))


def signal_words(templates: list[Counter]) -> list[str]:
    """A few words of which every passage close enough to one of the templates has at least one.

    Short words are common in any text, so they are only taken where no others are left.
    """
    left = [dict(t) for t in templates]
    # A match can lack a certain number of bigrams, so the chosen words have to be in one more.
    needed = [int(t.total() * (2 - 2 * MIN_DICE) / (2 - MIN_DICE) + 1e-9) + 1 for t in templates]
    words = {w for t in templates for b in t for w in b.split()}
    within = {w: [(i, held) for i, t in enumerate(templates) if (held := [b for b in t if w in b])] for w in words}
    chosen: list[str] = []
    while any(n > 0 for n in needed):
        gains = {w: sum(min(1.0, sum(left[i].get(b, 0) for b in held) / needed[i]) for i, held in places if needed[i] > 0)
                 for w, places in within.items()}
        chosen.append(max(gains, key=lambda w: (gains[w] > 0 and len(w) > 4, gains[w], w)))
        for i, held in within[chosen[-1]]:
            needed[i] -= sum(left[i].pop(b, 0) for b in held)
    return sorted(chosen)


def _family(name: str) -> str:
    """Licences of one family have nearly the same wording."""
    return "GPL" if "GPL" in name else name.split("-")[0]


def _sql_template(name: str, template: Counter) -> str:
    """A template with its bigrams among ``hits``, as SQL; bigrams are letters, digits and spaces."""
    total = template.total()
    words = ", ".join(f"'{b}'" for b in template)
    repeated = ", ".join(f"named_struct('words', '{b}', 'n', {n})" for b, n in template.items() if n > 1)
    return (f"named_struct('own', filter(hits, h -> h.words IN ({words})), 'license', '{name}', 'family', '{_family(name)}', "
            f"'total', {total}, 'least', {ceil(total * MIN_DICE / (2 - MIN_DICE) - 1e-9)}, "
            f"'most', {int(total * (2 - MIN_DICE) / MIN_DICE + 1e-9)}, "
            f"'repeated', cast(array({repeated}) AS array<struct<words:string,n:int>>))")


def _windows(template: Column) -> Column:
    """Windows of a text close to one template.

    A window begins and ends with a bigram of the template. From each such bigram on, the best end is taken.
    """
    own, total, most = template["own"], template["total"], template["most"]

    def best_end(start: Column, i: Column) -> Column:
        ahead = F.filter(F.slice(own, i + 1, most), lambda h: h["at"] < start["at"] + most)
        length = lambda h: h["at"] - start["at"] + 1
        return F.array_max(F.transform(ahead, lambda h, j: F.struct(
            ((j + 1) / (length(h) + total)).alias("share"), (j + 1).alias("bigrams"), length(h).alias("length"))))

    def measured(start: Column) -> Column:
        def with_end(end: Column) -> Column:
            words = F.transform(F.slice(own, start["i"] + 1, end["bigrams"]), lambda h: h["words"])
            # A bigram counts as often as both sides have it.
            times = lambda r: F.least(r["n"], F.size(F.filter(words, lambda w: w == r["words"])))
            both = F.aggregate(template["repeated"], F.size(F.array_distinct(words)),
                               lambda n, r: n + F.greatest(F.lit(0), times(r) - 1))
            return F.struct(template["family"].alias("family"), start["at"].alias("at"), end["length"].alias("length"),
                            both.alias("shared"), (2 * both / (end["length"] + total)).alias("similarity"),
                            template["license"].alias("license"))

        return _bound(best_end(start, start["i"]), with_end)

    starts = F.filter(F.transform(own, lambda h, i: F.struct(h["at"].alias("at"), i.alias("i"))),
                      lambda s: F.get(own, s["i"] + template["least"] - 1)["at"] < s["at"] + most)
    return F.filter(F.transform(starts, measured), lambda w: w["similarity"] >= MIN_DICE)


def _best_of_each_place(windows: Column) -> Column:
    """``similarity`` and ``license`` of the windows that share most with their template where several of a family overlap."""
    result = "array<struct<similarity:double,license:string>>"
    window = "struct<family:string,at:int,length:int,shared:int,similarity:double,license:string>"
    found = lambda w: F.array(F.struct(w["similarity"].alias("similarity"), w["license"].alias("license"))).cast(result)
    state = lambda done, last: F.struct(done.cast(result).alias("done"), last.cast(window).alias("last"))

    def step(seen: Column, w: Column) -> Column:
        last = seen["last"]
        same_place = (w["family"] == last["family"]) & ((2 * w["at"] + w["length"] <= 2 * (last["at"] + last["length"])) | (2 * last["at"] + last["length"] >= 2 * w["at"]))
        better = F.struct(w["shared"], w["similarity"]) > F.struct(last["shared"], last["similarity"])
        return (F.when(last.isNull() | same_place & better, state(seen["done"], w))
                 .when(same_place, seen)
                 .otherwise(state(F.array_union(seen["done"], found(last)), w)))

    return F.aggregate(F.array_sort(windows), state(F.array(), F.lit(None)), step, lambda seen: F.when(
        seen["last"].isNull(), seen["done"]).otherwise(F.array_union(seen["done"], found(seen["last"]))))


def license_notices(texts: DataFrame) -> DataFrame:
    """``texts`` with, in place of the lower-case text ``lowered``, its ``notices``: each one's ``similarity`` and ``license``."""
    templates = [(name, template_bigrams(notice)) for name, notice in TEMPLATES]
    signals = signal_words([t for _, t in templates])
    known = ", ".join(f"'{b}'" for b in sorted({b for _, t in templates for b in t}))
    others = [c for c in texts.columns if c != "lowered"]

    lowered = F.col("lowered")
    plain = F.trim(F.regexp_replace(lowered, r"[^\p{L}\p{N}]+", " "))
    pairs = texts.select(*others, F.when(reduce(or_, [lowered.contains(w) for w in signals]), _bigrams(plain)).alias("pairs"))
    # One expression that names each column once stays computed once when later filters are moved below it.
    near = F.expr(f"transform(array(filter(pairs, h -> h.words IN ({known}))), hits -> CASE WHEN size(hits) > 0 THEN "
                  f"filter(array({', '.join(_sql_template(*t) for t in templates)}), t -> size(t.own) >= t.least) END)[0]")
    return pairs.select(*others, _best_of_each_place(F.flatten(F.transform(near, _windows))).alias("notices"))


def find_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: the names of the ``licenses`` found, and the best match with its ``similarity``.

    Null and empty texts have none. Repeated rows and null ids are kept; other columns are ignored.
    """
    found = license_notices(docs.select(F.col(id_column), F.lower(text_column).alias("lowered")))
    best = F.array_max("notices")
    return found.select(
        id_column, F.coalesce(F.array_sort(F.array_distinct("notices.license")), F.array()).alias("licenses"),
        best["license"].alias("best_license"), best["similarity"].alias("similarity"))
