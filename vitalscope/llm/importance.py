"""Importance resampling: draw the documents that look most like a target set.

Words and word pairs are hashed to buckets.  A bucket's gain tells how much more
often the target texts use it than the corpus does; a document's weight is the
mean gain of its features, and Gumbel noise added to it makes taking the highest
scores a draw without replacement.  Tasks join the texts of a batch and find all
words in one pass of a pattern; only bucket counts, whose number is fixed, reach
the driver.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import partial
from itertools import islice
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalscope.llm.words import slices
from vitalscope.operators.ranking import with_places
from vitalscope.sources.storage import saved

BUCKETS = 10_000
#: Documents with fewer words are never drawn.
LEAST_WORDS = 20
#: Percent of the other documents that a draw takes.
SHARE = 25
SEED = 7

#: Digits, letters and everything beyond ASCII, in lower-cased UTF-8.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
#: Stands between joined texts; no word holds it.
SENTINEL = b"\n"
#: Words held as objects at a time, however long a text is.
BLOCK = 200_000


def features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Document numbers and buckets of all features of ``texts``, block by block.

    Each block ends with its number of words: its first features are its
    words in order, the others are pairs of consecutive words.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes + len(SENTINEL))
    joined = SENTINEL.join(texts.to_pylist()).lower()
    found = WORD.finditer(joined)
    last, last_document = 0, -1
    while block := list(islice(found, BLOCK)):
        words = [m[0] for m in block]
        documents = np.searchsorted(ends, np.fromiter((m.start() for m in block), np.int64, len(block)), side="right")
        single = np.fromiter(map(crc32, words), np.int64, len(words))
        before = np.concatenate([[last], single[:-1]])
        # A checksum goes on from that of the word before, so pairs are never joined.
        pairs = np.fromiter((crc32(b" " + word, start) for word, start in zip(words, before.tolist())), np.int64, len(words))
        whole = np.concatenate([[last_document], documents[:-1]]) == documents
        last, last_document = int(single[-1]), int(documents[-1])
        yield np.concatenate([documents, documents[whole]]), np.concatenate([single, pairs[whole]]) % BUCKETS, len(words)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(BUCKETS, np.int64)
    for batch in slices(batches):
        for _, buckets, _ in features(batch.column("text")):
            counts += np.bincount(buckets, minlength=BUCKETS)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(counts[used])], ["bucket", "n"])


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """Features of all ``texts(text)`` in each bucket."""
    counts = texts.select("text").mapInArrow(_count, "bucket int, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(BUCKETS, np.int64)
    for bucket, n in counts.collect():  # at most BUCKETS rows
        out[bucket] = n
    return out


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in ``target`` and in ``corpus``."""
    total, target_total = float(corpus.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1.0) * (total + BUCKETS) / ((s + 1.0) * (target_total + BUCKETS))))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def _weigh(batches: Iterator[pa.RecordBatch], gain: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        n = batch.num_rows
        n_words, n_features, total = np.zeros(n, np.int64), np.zeros(n, np.int64), np.zeros(n, np.int64)
        for documents, buckets, words in features(batch.column("text")):
            n_words += np.bincount(documents[:words], minlength=n)
            n_features += np.bincount(documents, minlength=n)
            total += np.bincount(documents, gain[buckets], minlength=n).astype(np.int64)  # whole numbers below 2**53
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").cast(pa.int64()), pa.array(n_words), pa.array(n_features), pa.array(total // np.maximum(n_features, 1))],
            ["doc_id", "n_words", "n_features", "weight"])


def resampled(docs: DataFrame, target: DataFrame, share: int = SHARE, seed: int = SEED) -> DataFrame:
    """``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` of every row of ``docs(doc_id, text)``.

    ``rank`` numbers the drawn documents from 1, highest score first; it is null
    for the others.  ``share`` percent of the documents with at least LEAST_WORDS
    words are drawn.  A null text counts as empty and has weight 0.  Every row
    counts, so a repeated document can be drawn twice; rows without a doc_id share
    their noise and come first among ties.  Other columns are ignored.
    """
    gain = gains(bucket_counts(docs), bucket_counts(target))
    weighed = docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        partial(_weigh, gain=gain), "doc_id bigint, n_words bigint, n_features bigint, weight bigint")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    noise = F.floor(F.lit(-1000.0) * F.log(-F.log(uniform)))
    scored = saved(weighed.withColumns({"score": F.col("weight") + noise, "long": F.col("n_words") >= LEAST_WORDS}), "resampling-scores")
    drawn = scored.where("long").count() * share // 100
    placed = with_places(scored, [F.col("long").desc(), F.col("score").desc(), F.col("doc_id")], "place")
    return placed.select("doc_id", "n_features", "weight", "score", F.when(F.col("place") < drawn, F.col("place") + 1).alias("rank"))
