"""Documents that contain test items, found by greedy string tiling.

Seeds are runs of five words.  Documents and test items that share seeds are
joined on them; each pair is then tiled: the longest common runs are marked
first, and shorter ones only where both sides are still free.  The share of the
item's words under tiles tells how much of the test a document gives away, also
when its parts come in another order.

Most seeds of a corpus occur in no test.  A bitmap of fixed size keeps them out
of the shuffle, whatever the size of the benchmark.  A phrase that many items
and many documents share would pair them all.  So every item leaves out its most
common seeds when pairs are formed, as many as no match can consist of alone,
and takes them back for the pairs that its other seeds have found.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalscope.llm.words import Words, rolling, slices
from vitalscope.sources.storage import saved

#: Words of the shortest tile.
TILE = 5
#: Share of a test item's words from which a document counts as contaminated.
COVERAGE = 0.5
#: Numbers of 64 bits in the bitmap of seeds, as a power of two.
BITMAP = 20
#: Everything in ASCII but letters and digits parts words.
SEPARATORS = bytes(i for i in range(128) if not chr(i).isalnum())


def _reach(free: np.ndarray, places: np.ndarray) -> np.ndarray:
    """How many free seeds at consecutive places start at each seed."""
    goes_on = np.zeros(len(free), bool)
    goes_on[:-1] = free[1:] & (np.diff(places) == 1)
    ends = np.flatnonzero(~goes_on)
    here = np.arange(len(free))
    return np.where(free, ends[np.searchsorted(ends, here)] - here + 1, 0)


def tile(item: np.ndarray, places: np.ndarray, seeds: np.ndarray) -> list[tuple[int, int, int]]:
    """Non-overlapping ``(item start, text start, words)``, longest first.

    ``item`` holds the item's seeds in order, ``seeds`` those of the text at
    ascending ``places``.  Memory grows with both lengths, not their product.
    """
    sides = [(item, np.arange(len(item)), np.isin(item, seeds)), (seeds, places, np.isin(seeds, item))]
    tiles = []

    def runs(size: int) -> list[tuple[np.ndarray, np.ndarray]]:
        starts = [np.flatnonzero(reach >= size) for reach in reaches]
        return [(at, rolling(values, size)[at] if len(at) else np.empty(0, np.uint64)) for at, (values, _, _) in zip(starts, sides)]

    while True:
        reaches = [_reach(free, where) for _, where, free in sides]
        low, high = 0, min(int(reach.max(initial=0)) for reach in reaches)
        size = high
        while low < high:  # the longest run that both sides hold
            (_, mine), (_, theirs) = runs(size)
            if np.isin(mine, theirs).any():
                low = size
            else:
                high = size - 1
            size = (low + high + 1) // 2
        if not low:
            return tiles
        (at, mine), (other, theirs) = runs(low)
        order = np.argsort(theirs, kind="stable")
        other, theirs = other[order], theirs[order]
        shared = np.isin(mine, theirs)
        at, mine = at[shared], mine[shared]
        first, last = np.searchsorted(theirs, mine), np.searchsorted(theirs, mine, side="right")
        free_item, free_text = sides[0][2], sides[1][2]
        passed: dict[int, int] = {}
        words, next_start = low + TILE - 1, 0
        for i, a, b in zip(at.tolist(), first.tolist(), last.tolist()):
            if i < next_start:
                continue
            k = passed.get(a, a)
            # Tiles of this length reach over one end of every run that they overlap.
            while k < b and not (free_text[other[k]] and free_text[other[k] + low - 1]):
                k += 1
            passed[a] = k
            if k == b:
                continue
            j = int(places[other[k]])
            tiles.append((i, j, words))
            next_start = i + words
            free_item[max(i - TILE + 1, 0):next_start] = False
            free_text[np.searchsorted(places, j - TILE + 1):np.searchsorted(places, j + words)] = False


def _seeds(batches: Iterator[pa.RecordBatch], bitmap: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
    """``(key, words, place, seed)`` of all seeds, or of those in the bitmap."""
    for batch in slices(batches):
        words = Words(batch.column("text"), SEPARATORS, lower=True)
        at, seeds = words.windows(TILE)
        if bitmap is not None:
            known = (bitmap[seeds >> np.uint64(64 - BITMAP)] >> (seeds & np.uint64(63)) & np.uint64(1)).astype(bool)
            at, seeds = at[known], seeds[known]
        row = np.searchsorted(words.first, at, side="right") - 1
        yield pa.RecordBatch.from_arrays(
            [batch.column("key").take(pa.array(row)), pa.array(words.counts[row].astype(np.int64)),
             pa.array(at - words.first[row]), pa.array(seeds.view(np.int64))], ["key", "words", "place", "seed"])


def _tiled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Coverage of the pairs that reach the least share."""
    for batch in batches:
        rows, shares, counts = [], [], []
        for r in range(batch.num_rows):
            item, hits = batch.column("item_seeds")[r].values, batch.column("hits")[r].values
            whole = item.field("seed").to_numpy()[np.argsort(item.field("place").to_numpy())].view(np.uint64)
            places = hits.field("place").to_numpy()
            order = np.argsort(places)
            tiles = tile(whole, places[order], hits.field("seed").to_numpy()[order].view(np.uint64))
            share = sum(length for _, _, length in tiles) / (len(whole) + TILE - 1)
            if share >= COVERAGE:
                rows.append(r)
                shares.append(share)
                counts.append(len(tiles))
        found = batch.select(["text", "item"]).take(pa.array(rows, pa.int64()))
        yield pa.RecordBatch.from_arrays(
            [*found.columns, pa.array(shares, pa.float64()), pa.array(counts, pa.int64())], ["text", "item", "coverage", "n_tiles"])


def _key(text: Column) -> Column:
    return F.unhex(F.md5(text))


def _bitmap(seeds: DataFrame) -> np.ndarray:
    """A bit for every seed, in a table whose size does not depend on their number."""
    slots = seeds.groupBy(F.shiftrightunsigned("seed", 64 - BITMAP).alias("slot")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(seed & 63 as int))")).alias("bits")).toArrow()
    bitmap = np.zeros(1 << BITMAP, np.uint64)
    bitmap[slots["slot"].to_numpy()] = slots["bits"].to_numpy().view(np.uint64)
    return bitmap


def _matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(text, item, coverage, n_tiles)`` for keys of texts and of test items that they give away."""
    schema = "key binary, words bigint, place bigint, seed bigint"
    tests = benchmark.where("text is not null").select(_key(benchmark["text"]).alias("key"), "text").distinct()
    items = saved(tests.mapInArrow(_seeds, schema).withColumnRenamed("key", "item"), "test-seeds")
    texts = docs.select(_key(docs["text"]).alias("key"), "text").mapInArrow(partial(_seeds, bitmap=_bitmap(items)), schema)
    hits = saved(texts.select(F.col("key").alias("text"), "place", "seed").distinct(), "shared-seeds")

    # A match covers COVERAGE of the words, so it holds at least this many seeds of the item.
    least = F.ceil(F.ceil(F.col("words") * COVERAGE) / TILE)
    by_use = Window.partitionBy("item").orderBy(F.desc("uses"), "seed").rowsBetween(Window.unboundedPreceding, 0)
    ranked = saved(items.groupBy("item", "words", "seed").agg(F.count(F.lit(1)).alias("n"))
                   .join(hits.groupBy("seed").agg(F.count(F.lit(1)).alias("uses")), "seed")
                   .select("item", "seed", (F.sum("n").over(by_use) < least).alias("common")), "ranked-seeds")
    telling = hits.join(ranked.where("not common").select("item", "seed"), "seed").select("text", "item", "place", "seed")
    others = telling.select("text", "item").distinct().join(ranked.where("common").select("item", "seed"), "item").join(
        hits, ["text", "seed"]).select("text", "item", "place", "seed")

    place = F.struct("place", "seed")
    pairs = telling.union(others).groupBy("text", "item").agg(F.collect_list(place).alias("hits"))
    whole = items.groupBy("item").agg(F.collect_list(place).alias("item_seeds"))
    return saved(pairs.join(whole, "item").mapInArrow(
        _tiled, "text binary, item binary, coverage double, n_tiles bigint"), "matches")


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of a document and a test item of which it holds at least half.

    Returns ``doc_id``, ``item_id``, ``coverage`` (share of the item's words
    under tiles) and ``n_tiles`` for rows of ``docs(doc_id, text, ...)`` and
    ``benchmark(item_id, text, ...)``; clean documents have no row.  Letters A-Z
    count as lower case and ASCII punctuation parts words.  Null and empty texts
    and items under five words match nothing; repeated documents are reported
    again, repeated test items once.  Other columns are ignored.
    """
    named = benchmark.select(F.col("item_id").cast("bigint").alias("item_id"), _key(benchmark["text"]).alias("item")).distinct()
    found = _matches(docs, benchmark).join(named, "item")
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), _key(docs["text"]).alias("text")).join(
        found, "text").select("doc_id", "item_id", "coverage", "n_tiles")


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Rows of ``docs`` that ``contaminated`` does not report, with all their columns.

    Null and empty texts stay, and repeated rows stay or go together.
    """
    found = _matches(docs, benchmark).select(F.col("text").alias("_found")).distinct()
    return docs.join(found, _key(docs["text"]) == found["_found"], "left_anti")
