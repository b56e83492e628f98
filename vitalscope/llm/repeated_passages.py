"""Exact passages that occur more than once in a corpus, found by fixed-block anchors.

Every document is cut into non-overlapping blocks of 18 words, the reference
index.  Every rolling run of 18 words probes it.  A passage of 35 words or more
always contains a whole block, so each of its copies has a run that hits.  Hits
are then extended: every 35-word window around a hit is compared over the whole
corpus, and the windows found twice make up the maximal repeats.

Both comparisons send hashes, not text.  About a million words of some
documents form a page; its distinct hashes are dealt by their value into
buckets of bounded size, and each bucket answers with the places that matched.
A passage that a third of all documents share is one hash per page.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalscope.llm.words import Words, blobs, mix, slices
from vitalscope.sources.storage import saved

#: Words of the shortest repeat, and of a reference block: 2 * BLOCK - 1 <= WINDOW.
WINDOW, BLOCK = 35, 18
#: Bytes of text whose hashes meet in one bucket.
BUCKET_BYTES = 8_000_000

_PIECE = "bucket int, page bigint, low binary, high binary, gaps binary, ids array<bigint>, keys array<bigint>, firsts array<bigint>, own binary"
_ANSWER = "page bigint, places binary, ids array<bigint>, keys array<bigint>, firsts array<bigint>"
_FOUND = "doc_id bigint, text_key bigint, starts binary"


def _around(starts: np.ndarray, before: int, after: int, size: int) -> np.ndarray:
    """Which of ``size`` places lie from ``before`` ahead of a start to ``after`` behind it."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, np.maximum(starts - before, 0), 1)
    np.add.at(change, np.minimum(starts + after, size), -1)
    return np.cumsum(change[:-1]) > 0


def _by_byte(numbers: np.ndarray) -> bytes:
    """Numbers as all their lowest bytes, then all the next ones: mostly zeros, which pack well."""
    return numbers.astype(np.int32).view(np.uint8).reshape(-1, 4).T.tobytes()


def _from_bytes(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view(np.int32).ravel()


def _places(column: pa.Array, firsts: np.ndarray) -> np.ndarray:
    """Word numbers in a slice from each document's binary of word numbers."""
    parts = [np.frombuffer(x.as_buffer(), np.int32).astype(np.int64) + first for x, first in zip(column, firsts) if x.is_valid]
    return np.concatenate(parts) if parts else np.empty(0, np.int64)


def _page(ids: pa.Array, keys: np.ndarray) -> int:
    """Number of a page, from the ids and texts of its rows in their order."""
    known = ids.is_valid().to_numpy(zero_copy_only=False)
    rows = mix(ids.fill_null(0).to_numpy().view(np.uint64)) + known
    rows = mix(keys + mix(rows + np.arange(len(keys), dtype=np.uint64)))
    return int(mix(np.bitwise_xor.reduce(rows, keepdims=True) + np.uint64(len(keys)))[0].view(np.int64))


def _pieces(batches: Iterator[pa.RecordBatch], buckets: int, extend: bool) -> Iterator[pa.RecordBatch]:
    """Hashes of a page's windows by bucket, and one row with the page's documents.

    The lowest bit tells whether a run is a reference block; when hits are
    extended every window counts as one.
    """
    for batch in slices(batches):
        words = Words(batch.column("text"))
        at, hashes = words.windows(WINDOW if extend else BLOCK)
        if extend:
            near = np.zeros(len(words), bool)
            hits = _places(batch.column("starts"), words.first)
            if len(hits):
                near = _around(hits, WINDOW - BLOCK, 1, len(words))
            at, hashes = at[near[at]], hashes[near[at]]
            hashes |= np.uint64(1)
        else:
            block = (at - np.repeat(words.first[:-1], words.counts)[at]) % BLOCK == 0
            hashes = hashes & ~np.uint64(1) | block
        order = np.argsort(hashes | np.uint64(1), kind="stable")
        same = np.zeros(len(order) + 1, bool)
        ranked = hashes[order] | np.uint64(1)
        same[1:-1] = ranked[1:] == ranked[:-1]
        heads = np.flatnonzero(~same[:-1])
        own = np.sort(at[order[same[:-1] | same[1:]]])
        if len(heads):
            blocks = np.bitwise_or.reduceat(hashes[order], heads)
            keep = np.argsort(order[heads])
            at, hashes = at[order[heads]][keep], blocks[keep]
        bucket = ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        at, hashes, bucket = at[order], hashes[order], bucket[order]
        bounds = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1], [True]])) if len(at) else np.zeros(1, int)
        gaps = np.diff(at, prepend=0)
        gaps[bounds[:-1]] = at[bounds[:-1]]
        n = len(bounds) - 1
        keys = batch.column("text_key").to_numpy().view(np.uint64)
        page = _page(batch.column("doc_id"), keys)
        lists = [pa.array([None] * n + [x], pa.list_(pa.int64())) for x in (
            batch.column("doc_id").to_pylist(), keys.view(np.int64), words.first[:-1])]
        yield pa.RecordBatch.from_arrays([
            pa.array(np.append(bucket[bounds[:-1]], page % buckets), pa.int32()), pa.array(np.full(n + 1, page)),
            blobs(hashes.astype(np.uint32), np.append(bounds, bounds[-1])),
            blobs((hashes >> np.uint64(32)).astype(np.uint32 if extend else np.uint8), np.append(bounds, bounds[-1])),
            pa.array([_by_byte(gaps[a:b]) for a, b in zip(bounds[:-1], bounds[1:])] + [b""], pa.binary()),
            *lists, pa.array([None] * n + [own.astype(np.int32).tobytes()], pa.binary())], _PIECE_NAMES)


_PIECE_NAMES = [part.split()[0] for part in _PIECE.split(", ")]


def _answers(table: pa.Table) -> pa.Table:
    """Places of a bucket's hashes that another page has too, one of them a reference block."""
    pages = table.filter(table["ids"].is_valid())
    pieces = table.filter(table["ids"].is_null())
    known = pages.select(["page", "own", "ids", "keys", "firsts"]).rename_columns(["page", "places", "ids", "keys", "firsts"])
    if not pieces.num_rows:
        return known
    low = np.frombuffer(b"".join(pieces["low"].to_pylist()), np.uint32)
    high = b"".join(pieces["high"].to_pylist())
    hashes = np.frombuffer(high, np.uint8 if len(high) == len(low) else np.uint32).astype(np.uint64) << np.uint64(32) | low
    order = np.argsort(hashes)
    ranked = hashes[order] >> np.uint64(1)
    heads = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
    sizes = np.diff(np.append(heads, len(ranked)))
    wanted = (sizes > 1) & (np.bitwise_or.reduceat(hashes[order], heads) & np.uint64(1) == 1)
    hit = np.zeros(len(hashes), bool)
    hit[order[np.repeat(wanted, sizes)]] = True
    places, start = [], 0
    for gaps in pieces["gaps"].to_pylist():
        at = np.cumsum(_from_bytes(gaps))
        places.append(at[hit[start:start + len(at)]].astype(np.int32).tobytes())
        start += len(at)
    filled = [bool(x) for x in places]
    none = [pa.nulls(sum(filled), pa.list_(pa.int64()))] * 3
    found = pa.table([pieces["page"].filter(pa.array(filled)), pa.array([x for x in places if x], pa.binary()), *none], known.column_names)
    return pa.concat_tables([found, known])


def _by_document(table: pa.Table) -> pa.Table:
    """Places of one page, told as word numbers of its documents."""
    places = np.sort(np.frombuffer(b"".join(table["places"].to_pylist()), np.int32))
    pages = table.filter(table["ids"].is_valid())
    ids, keys, firsts = (pages[c][0].values for c in ("ids", "keys", "firsts"))
    firsts = firsts.to_numpy()
    bounds = np.append(np.searchsorted(places, firsts), len(places))
    owner = np.repeat(np.arange(len(firsts)), np.diff(bounds))
    found = blobs((places - firsts[owner]).astype(np.int32), bounds)
    full = pa.array(np.diff(bounds) > 0)
    return pa.table([ids.filter(full), keys.filter(full), found.filter(full)], ["doc_id", "text_key", "starts"])


def _matched(docs: DataFrame, buckets: int, extend: bool) -> DataFrame:
    pieces = docs.mapInArrow(partial(_pieces, buckets=buckets, extend=extend), _PIECE)
    answers = pieces.groupBy("bucket").applyInArrow(_answers, _ANSWER)
    found = answers.groupBy("page").applyInArrow(_by_document, _FOUND)
    return saved(found.dropDuplicates(["doc_id", "text_key"]), "repeats")


def _with_places(docs: DataFrame, found: DataFrame, how: str) -> DataFrame:
    found = found.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "starts")
    return docs.join(found, (F.col("text_key") == F.col("_key")) & F.col("doc_id").eqNullSafe(F.col("_id")), how).select(
        "doc_id", "text_key", "text", "starts")


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        counts, removed, texts = [], [], []
        for text, starts in zip(batch.column("text"), batch.column("starts")):
            words = text.as_buffer().to_pybytes().split() if text.is_valid else []
            counts.append(len(words))
            if starts.is_valid:
                gone = _around(np.frombuffer(starts.as_buffer(), np.int32).astype(np.int64), 0, WINDOW, len(words))
                words = list(compress(words, ~gone))
            removed.append(counts[-1] - len(words))
            texts.append(b" ".join(words))
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
            pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "kept_text"])


def without_repeats(docs: DataFrame) -> DataFrame:
    """Texts of ``docs(doc_id, text, ...)`` without passages that occur elsewhere.

    A word goes if it lies in a run of 35 words that also starts anywhere else,
    in the same document or another; runs are judged on the input.  Returns one
    row per row with ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text``,
    the kept words joined by single spaces.  A null text counts as empty; a row
    repeated in the input is a copy of the other and loses every long run; other
    columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", F.xxhash64("text").alias("text_key"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + size // BUCKET_BYTES
    hits = _matched(docs, buckets, extend=False)
    repeats = _matched(_with_places(docs, hits, "inner"), buckets, extend=True)
    return _with_places(docs, repeats, "left").mapInArrow(
        _without, "doc_id bigint, n_words bigint, n_removed bigint, kept_text string")
