"""Document quality by co-training a text-content and a page-metadata classifier.

Each classifier sees its own view of a document. Over several rounds, each labels the documents it
is most sure of for the other one; in the end both views are calibrated on labelled rows and
combined to score every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import reliable_checkpoint
from . import logistic
from .textarrays import PUNCTUATION, byte_set, mix, span_hashes, text_bytes, text_slices, word_spans
from .whitening import sum_over_rows

MAX_LABELLED = 12_000
ROUNDS, STEPS = 3, 2
# Logits from which a view is sure, and the width of the bins that documents are counted in.
SURE, BIN = 3.0, 0.25
# A view teaches only labels of which this share is right, measured on at least so many labelled rows.
RELIABLE, LEAST_TOLD = 0.995, 10
_MARKS, _DIGITS, _UPPER = byte_set(PUNCTUATION), byte_set(b"0123456789"), byte_set(bytes(range(65, 91)))
_PLAIN_MARKS = byte_set(b".,;:!?'\"()-")
CONTENT, METADATA = 9, 6


def views(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The content view and the metadata view of every text, a row of numbers each.

    Content: how words are written and repeated. Metadata: what a page's record would list about
    its size and layout without a look at the words.
    """
    data, offsets = text_bytes(column)
    starts, ends, bounds = word_spans(data, offsets)
    size, words = np.maximum(1, np.diff(offsets)), np.maximum(1, np.diff(bounds))
    count = lambda flags, cuts: np.diff(np.append(0, np.cumsum(flags))[cuts])
    owner = np.repeat(np.arange(len(column)), np.diff(bounds))
    _, first, times = np.unique(span_hashes(data, starts, ends) ^ mix(owner.astype(np.uint64) + np.uint64(1)),
                                return_index=True, return_counts=True)
    distinct, most = np.bincount(owner[first], minlength=len(column)), np.zeros(len(column))
    np.maximum.at(most, owner[first], times)
    marked = _MARKS[data]
    odd = marked & ~_PLAIN_MARKS[data]
    content = [count(marked, offsets) / size, count(odd, offsets) / size, count(_DIGITS[data], offsets) / size,
               count(_UPPER[data], offsets) / size, distinct / words, most / words, np.sqrt(most / words),
               count(marked[ends - 1] if len(ends) else marked[:0], bounds) / words, np.log1p(distinct) / np.log1p(words)]
    lines, spaces = count(data == 10, offsets) + 1, count(data == 32, offsets)
    metadata = [np.log1p(size), np.log1p(lines), np.log1p(size / lines), np.log1p(size / words), spaces / size,
                np.log1p(size / lines) ** 2]
    return np.column_stack(content), np.column_stack(metadata)


@dataclass
class QualityModel:
    """One classifier per view and the curve that combines their logits."""

    content: logistic.Logistic
    metadata: logistic.Logistic
    both: logistic.Logistic

    def scores(self, content: np.ndarray, metadata: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        logits = np.column_stack([self.content.logit(content), self.metadata.logit(metadata)])
        return self.both.score(logits), self.content.score(content), self.metadata.score(metadata)


def _slopes(rows: np.ndarray, labels: np.ndarray, model: logistic.Logistic) -> tuple[np.ndarray, np.ndarray]:
    """First and second derivatives of the likelihood, summed over rows."""
    design, chance = np.column_stack([np.ones(len(rows)), (rows - model.mean) / model.scale]), model.score(rows)
    return design.T @ (labels - chance), (design.T * (chance * (1 - chance))) @ design


def _trusted(logits: np.ndarray, right: np.ndarray) -> float:
    """The logit from which a view is sure and has nearly always been right on rows that it didn't learn from."""
    order = np.argsort(-logits, kind="stable")
    hits, told = np.cumsum(right[order]), np.arange(1, len(order) + 1)
    good = np.flatnonzero((hits >= RELIABLE * told) & (told >= LEAST_TOLD))
    return max(SURE, float(logits[order[good[-1]]])) if len(good) else np.inf


def _cut(counts: np.ndarray, wanted: float) -> int:
    """How many bins from the first on hold the wanted number of documents."""
    return min(len(counts), int(np.searchsorted(np.cumsum(counts), wanted)) + 1)


def co_train(seen: tuple[np.ndarray, np.ndarray], labels: np.ndarray, pool: DataFrame, rounds: int = ROUNDS) -> QualityModel:
    """Train both views on the labelled rows and on what the other view is sure of among all of ``pool``.

    ``pool`` has the column ``values``: both views of a document in one array. The documents stay where they
    are: each pass returns counts by confidence, or the sums that a step of Newton's method needs. A third
    of the labelled rows takes no part in training; they calibrate the combination.
    """
    train = np.arange(len(labels)) % 3 != 0 if len(labels) >= 30 else np.ones(len(labels), bool)
    check = ~train if len(labels) >= 30 else train
    models = [logistic.fit(view[train], labels[train]) for view in seen]
    sizes, edges, share = (CONTENT, METADATA), np.arange(-30, 30.01, BIN), labels[train].mean()
    split = lambda block: (block[:, :CONTENT], block[:, CONTENT:])
    add_up = lambda size, part: sum_over_rows(pool, "values", CONTENT + METADATA, size, "double", part)
    for turn in range(rounds):
        confidence = add_up(2 * (len(edges) - 1), lambda block, models=tuple(models): np.concatenate(
            [np.histogram(m.logit(v), edges)[0].astype(float) for m, v in zip(models, split(block), strict=True)])).reshape(2, -1)
        total = confidence[0].sum() * (turn + 1) / (4 * rounds)
        if not total:
            break
        # Both labels are handed over in the proportion of the labelled rows, the surest documents first.
        told, marks = [m.logit(v[check]) for m, v in zip(models, seen, strict=True)], labels[check]
        low = [min(-_trusted(-t, marks == 0), edges[_cut(c, (1 - share) * total)]) for c, t in zip(confidence, told, strict=True)]
        high = [max(_trusted(t, marks == 1), edges[-1 - _cut(c[::-1], share * total)]) for c, t in zip(confidence, told, strict=True)]
        teachers = tuple(models)
        for _ in range(STEPS):
            def lesson(block: np.ndarray, models: tuple = tuple(models), teachers: tuple = teachers, low: list = low, high: list = high) -> np.ndarray:
                parts, own = [], split(block)
                for view in (0, 1):
                    told = teachers[1 - view].logit(own[1 - view])
                    sure = (told <= low[1 - view]) | (told >= high[1 - view])
                    parts += _slopes(own[view][sure], (told[sure] > 0).astype(float), models[view])
                return np.concatenate([p.ravel() for p in parts])

            widths = [k + 1 for k in sizes]
            sums = np.split(add_up(sum(w + w * w for w in widths), lesson), np.cumsum([widths[0], widths[0] ** 2, widths[1]]))
            for view, width in enumerate(widths):
                slope, bend = _slopes(seen[view][train], labels[train], models[view])
                old, ridge = models[view], np.append(1e-2, np.ones(width - 1))
                step = np.linalg.solve(bend + sums[2 * view + 1].reshape(width, width) + np.diag(ridge), slope + sums[2 * view] - ridge * old.weights)
                models[view] = logistic.Logistic(old.mean, old.scale, old.weights + step * min(1.0, 5 / (np.abs(step).max() + 1e-9)))
    logits = np.column_stack([m.logit(v[check]) for m, v in zip(models, seen, strict=True)])
    return QualityModel(*models, logistic.fit(logits, labels[check], ridge=1e-2))


def _values(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``id`` and both views of every document in one array."""
    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch):
                both = np.column_stack(views(rows.column("text")))
                lists = pa.ListArray.from_arrays(np.arange(0, both.size + 1, both.shape[1], dtype=np.int32), both.ravel())
                yield pa.RecordBatch.from_arrays([rows.column("id"), lists], ["id", "values"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("id"), F.col(text).alias("text")).mapInArrow(tasks, f"id {kind}, values array<double>")


def learn_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "quality", text: str = "text",
                  max_labelled: int = MAX_LABELLED) -> QualityModel | None:
    """Co-train on about ``max_labelled`` labelled documents, or all if there are fewer, and all unlabelled ones.

    The labelled ones are chosen by a hash of their key; of rows that repeat a key one counts. Null labels
    count as unlabelled. Without a labelled document there is no model.
    """
    marked = labels.where(F.col(label).isNotNull()).select(F.col(key).alias("marked"), F.col(label).cast("int").alias("label")).dropDuplicates(["marked"])
    # The labels are joined once; every later pass reads this table where it lies.
    every = reliable_checkpoint(_values(docs, key, text).join(marked, F.col("id") == F.col("marked"), "left").drop("marked"))
    known = every.where("label IS NOT NULL")
    share = max_labelled / max(1, known.select("id").distinct().count())
    chosen = known.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < share * (1 << 20))
    rows = sorted(chosen.groupBy("id").agg(F.min(F.struct("values", "label")).alias("row")).select("id", "row.*").collect())
    if not rows:
        return None
    seen = np.array([r["values"] for r in rows])
    return co_train((seen[:, :CONTENT], seen[:, CONTENT:]), np.array([r["label"] for r in rows], float), every.where("label IS NULL"))


def score_quality(docs: DataFrame, model: QualityModel | None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``score`` (0 to 1, higher is better) and each view's own score for every row.

    Null texts count as empty and get a score like any others; without a model all scores are null.
    """
    kind = docs.schema[key].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch):
                scores = shared.value.scores(*views(rows.column("text"))) if shared.value else [[None] * len(rows)] * 3
                yield pa.RecordBatch.from_arrays([rows.column("id"), *(pa.array(s, pa.float64()) for s in scores)],
                                                 ["id", "score", "content_score", "metadata_score"])

    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    return rows.mapInArrow(tasks, f"id {kind}, score double, content_score double, metadata_score double").withColumnRenamed("id", key)
