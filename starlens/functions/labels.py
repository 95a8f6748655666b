"""Sentiment label expressions: top label of a score list and the two label mappings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Label names a text classifier may emit, mapped to the three classes. Used when comparing
# models and when checking them against human labels.
LOOKUP_LABELS = {
    "LABEL_0": "neg", "LABEL_1": "neu", "LABEL_2": "pos",
    "negative": "neg", "neutral": "neu", "positive": "pos",
    "NEGATIVE": "neg", "NEUTRAL": "neu", "POSITIVE": "pos",
}


def probabilities(scores: Column, is_logits: Column) -> Column:
    """The score list as probabilities: a softmax of the values when they are logits."""
    mx = F.array_max(F.transform(scores, lambda x: x["score"]))
    total = F.aggregate(scores, F.lit(0.0), lambda acc, x: acc + F.exp(x["score"] - mx))
    soft = F.transform(
        scores,
        lambda x: F.struct(x["label"].alias("label"), (F.exp(x["score"] - mx) / total).alias("score")),
    )
    return F.when(is_logits, soft).otherwise(scores)


def top_label(probs: Column) -> Column:
    """struct(label, score) of the largest probability; the first in list order wins a tie."""
    best = F.array_max(F.transform(probs, lambda x: x["score"]))
    return F.get(F.filter(probs, lambda x: x["score"] == best), 0)


def sentiment_by_substring(label: Column) -> Column:
    """Three-way sentiment from a label by substring: 'neg', then 'neu', then 'pos', else 'neu'."""
    low = F.lower(F.coalesce(label, F.lit("")))
    return (F.when(low.contains("neg"), "neg")
             .when(low.contains("neu"), "neu")
             .when(low.contains("pos"), "pos")
             .otherwise("neu"))


def sentiment_by_lookup(label: Column, any_case: bool = False) -> Column:
    """Map known label names to neg/neu/pos; other labels pass through unchanged."""
    if any_case:
        low = F.lower(label)
        return (F.when(low.isin("label_0", "negative"), "neg")
                 .when(low.isin("label_1", "neutral"), "neu")
                 .when(low.isin("label_2", "positive"), "pos")
                 .otherwise(label))
    out = label
    for src in reversed(list(LOOKUP_LABELS)):
        out = F.when(label == src, LOOKUP_LABELS[src]).otherwise(out)
    return out
