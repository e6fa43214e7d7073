"""Multinomial naive Bayes over word tokens, trained and applied with joins and aggregates."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import tokens
from ..session import reliable_checkpoint
from .joins import join_lookup
from .partitions import spread_small_input


@dataclass(frozen=True)
class NaiveBayesModel:
    """Per-word log likelihoods (one column per label) and the log priors of the labels."""

    log_likelihood: DataFrame  # word, ll_<label> for every label
    labels: tuple[int, ...]
    log_prior: dict[int, float]


def _ll(label: int) -> str:
    return f"ll_{label}".replace("-", "m")


def train_naive_bayes(train: DataFrame, label_col: str = "label", text_col: str = "text") -> NaiveBayesModel:
    """Fit P(c) and Laplace-smoothed P(w|c) = (n(w,c) + 1) / (tokens in c + |V|).

    The label set and the per-label totals are a handful of numbers; the vocabulary stays a
    DataFrame, materialised once in the checkpoint folder.
    """
    rows_per_label = {r[0]: r[1] for r in train.groupBy(label_col).count().collect()}
    labels = tuple(sorted(rows_per_label))
    total_rows = sum(rows_per_label.values())
    log_prior = {c: math.log(rows_per_label[c] / total_rows) for c in labels}

    counts = spread_small_input(train.select(label_col, text_col)).select(
        label_col, F.explode(tokens(text_col)).alias("word")
    ).groupBy("word").pivot(
        label_col, list(labels)
    ).count()
    counts = reliable_checkpoint(counts.fillna(0, subset=[str(c) for c in labels]))
    totals = counts.agg(F.count("*").alias("_v"), *[F.sum(F.col(str(c))).alias(str(c)) for c in labels]).first()
    vocab = totals["_v"]
    model = counts.select(
        "word",
        *[
            F.log((F.col(str(c)) + 1) / F.lit(float((totals[str(c)] or 0) + vocab))).alias(_ll(c))
            for c in labels
        ],
    )
    return NaiveBayesModel(model, labels, log_prior)


def predict_naive_bayes(model: NaiveBayesModel, rows: DataFrame, id_col: str = "review_id",
                        text_col: str = "text", max_broadcast_rows: int | None = None) -> DataFrame:
    """``(id, predicted)`` for each row: the label with the larger score, the larger label on a tie.

    Tokens are first counted per (row, word), then joined to the vocabulary; words outside it
    add nothing. Every row also contributes a zero term so rows without known words still get
    their prior-only prediction.
    """
    per_word = spread_small_input(rows.select(id_col, text_col)).select(
        id_col, F.explode(tokens(text_col)).alias("word")
    ).groupBy(id_col, "word").agg(
        F.count("*").alias("_n")
    )
    lookup = model.log_likelihood.withColumnRenamed("word", "_word")
    limit = {} if max_broadcast_rows is None else {"max_broadcast_rows": max_broadcast_rows}
    terms = join_lookup(per_word, lookup, "word", "_word", **limit).select(
        id_col, *[(F.col("_n") * F.col(_ll(c))).alias(_ll(c)) for c in model.labels]
    )
    zeros = rows.select(id_col, *[F.lit(0.0).alias(_ll(c)) for c in model.labels])
    scores = terms.unionByName(zeros).groupBy(id_col).agg(
        *[(F.sum(_ll(c)) + F.lit(model.log_prior[c])).alias(_ll(c)) for c in model.labels]
    )
    best = F.lit(model.labels[0])
    best_score = F.col(_ll(model.labels[0]))
    for c in model.labels[1:]:
        take = F.col(_ll(c)) >= best_score
        best = F.when(take, F.lit(c)).otherwise(best)
        best_score = F.greatest(best_score, F.col(_ll(c)))
    return scores.select(id_col, best.cast("int").alias("predicted"))
