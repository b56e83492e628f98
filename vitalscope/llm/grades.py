"""Expected quality grades of documents by ordinal regression on hashed text.

One score per document, the sum of the weights of its hashed features, is held
against ordered thresholds: the chance of a grade up to k is the logistic of
threshold k minus the score.  So all grades share their weights, and a document
gets an expected grade and the chance to reach the highest one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalscope.llm.words import WHITE_SPACE, Words, lists, slices

#: Bits of a feature number.
BITS = 18
#: Labelled documents that the model is fitted on, at most.
SAMPLE = 16_000
#: Share of the sample in which a feature has to occur to get a weight.
COMMON = 0.0014
STEPS, BATCH, RATE, SHRINK = 2200, 128, 0.01, 1e-4

_LETTERS = bytes(i for i in range(256) if i > 127 or chr(i).isalnum()) + WHITE_SPACE


class GradeModel(NamedTuple):
    weights: np.ndarray
    thresholds: np.ndarray


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct feature numbers of every text, and their bounds.

    Features are lower-case words, runs of punctuation, and how long and how
    repetitive the text is.
    """
    words, marks = Words(texts, lower=True), Words(texts, _LETTERS)
    n = len(texts)
    found = [words.documents().astype(np.uint64) << np.uint64(40) | words.hashes >> np.uint64(24),
             marks.documents().astype(np.uint64) << np.uint64(40) | (marks.hashes ^ np.uint64(0x5555 << 40)) >> np.uint64(24)]
    row = np.unique(found[0])
    bounds = np.searchsorted(row, np.arange(n + 1, dtype=np.uint64) << np.uint64(40))
    fresh = 10 * np.diff(bounds) // np.maximum(words.counts, 1)
    shape = [k * 64 + v for k, v in enumerate((fresh, np.log2(words.counts + 1).astype(np.int64)))]
    rows = np.arange(n, dtype=np.uint64) << np.uint64(BITS)
    keys = np.concatenate([(k >> np.uint64(40)) << np.uint64(BITS) | k & np.uint64((1 << BITS) - 1) for k in (row, np.unique(found[1]))]
                          + [rows | s.astype(np.uint64) for s in shape])
    keys = np.unique(keys)
    return ((keys & np.uint64((1 << BITS) - 1)).astype(np.int32),
            np.searchsorted(keys, np.arange(n + 1, dtype=np.uint64) << np.uint64(BITS)))


def _featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        yield pa.RecordBatch.from_arrays([batch.column("grade"), lists(*features(batch.column("text")), pa.int32())], ["grade", "features"])


def _chances(score: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Chance of a grade above 0, 1, ... for every score."""
    return 1 / (1 + np.exp(np.clip(thresholds[None, :] - score[:, None], -40, 40)))


def fit_arrays(grades: np.ndarray, numbers: np.ndarray, bounds: np.ndarray) -> GradeModel:
    """Fit by mini-batches with Adam; thresholds are kept in order."""
    common = np.bincount(numbers, minlength=1 << BITS)[numbers] >= COMMON * len(grades)
    numbers, bounds = numbers[common], np.concatenate([[0], np.cumsum(common)])[bounds]
    levels, rng = int(grades.max(initial=1)), np.random.default_rng(3)
    above = np.array([(grades > k).mean() if len(grades) else 0.5 for k in range(levels)]).clip(0.01, 0.99)
    p = np.concatenate([np.zeros(1 << BITS), np.log((1 - above) / above)])
    m, v = np.zeros_like(p), np.zeros_like(p)
    order = np.concatenate([rng.permutation(len(grades)) for _ in range(1 + STEPS * BATCH // len(grades))])
    for step in range(1, STEPS + 1):
        rows = order[(step - 1) * BATCH:step * BATCH]
        sizes = bounds[rows + 1] - bounds[rows]
        own = np.concatenate([numbers[bounds[r]:bounds[r + 1]] for r in rows])
        owner = np.repeat(np.arange(len(rows)), sizes)
        up = _chances(np.bincount(owner, p[own], len(rows)), p[1 << BITS:])
        edge = np.concatenate([np.ones((len(rows), 1)), up, np.zeros((len(rows), 1))], axis=1)
        y = grades[rows]
        i = np.arange(len(rows))
        chance = np.maximum(edge[i, y] - edge[i, y + 1], 1e-9)
        slope = edge * (1 - edge)
        score_slope = -(slope[i, y] - slope[i, y + 1]) / chance
        g = np.bincount(own, score_slope[owner], len(p)) / len(rows) + SHRINK * p
        for k in range(levels):
            g[(1 << BITS) + k] = (slope[:, k + 1] * ((y == k + 1) * 1.0 - (y == k)) / chance).sum() / len(rows)
        m += 0.1 * (g - m)
        v += 0.001 * (g * g - v)
        p -= RATE * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
        p[1 << BITS:] = np.maximum.accumulate(p[1 << BITS:])
    return GradeModel(p[:1 << BITS].astype(np.float32), p[1 << BITS:])


def fit(docs: DataFrame, labels: DataFrame) -> GradeModel:
    """Fit on documents with a grade from 0 up in ``labels(doc_id, grade)``.

    At most about SAMPLE labels, chosen by a hash of their doc_id, are used, so
    the sample's size is known when it is sent to the tasks that read texts.
    """
    known = labels.where("grade >= 0 and doc_id is not null").groupBy("doc_id").agg(F.min("grade").cast("int").alias("grade"))
    share = min(1.0, SAMPLE / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    table = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("grade", "text").mapInArrow(
        _featurize, "grade int, features array<int>").toArrow().combine_chunks()
    if not table.num_rows:
        return GradeModel(np.zeros(1 << BITS, np.float32), np.zeros(1))
    column = table["features"].chunk(0)
    return fit_arrays(table["grade"].to_numpy(), column.values.to_numpy(), column.offsets.to_numpy())


def _grade(batches: Iterator[pa.RecordBatch], model: GradeModel) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        numbers, bounds = features(batch.column("text"))
        up = _chances(np.add.reduceat(model.weights[numbers].astype(float), bounds[:-1]), model.thresholds)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(up.sum(1)), pa.array(up[:, -1])],
                                         ["doc_id", "expected_grade", "top_probability"])


def graded(docs: DataFrame, model: GradeModel, least: float = 0.5) -> DataFrame:
    """``doc_id``, ``expected_grade``, ``top_probability`` and ``kept`` of every row.

    ``top_probability`` is the chance of the highest grade, ``kept`` whether it
    reaches ``least``.  A null text counts as empty and is graded by its length
    alone; repeated rows are graded alike; other columns are ignored.
    """
    slim = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return slim.mapInArrow(partial(_grade, model=model), "doc_id bigint, expected_grade double, top_probability double").withColumn(
        "kept", F.col("top_probability") >= least)
