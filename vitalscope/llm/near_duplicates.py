"""Near-duplicate documents by MinHash bands with sequential Bayesian verification.

A document is the set of its distinct five-word shingles.  Documents with equal
sets are one class from the start.  128 MinHash values per class are cut into
32 bands of 4; classes that share a band are candidates (two texts of
similarity 0.75 miss all bands with a chance of 5e-6).  A candidate pair is
compared hash by hash in batches and given up once the posterior chance that
its similarity reaches the threshold falls below ``MISS``; what survives is
confirmed on the full sets.

Within a band all members are first compared with one of them.  Then they meet
in small random slots.  Both cost as much as there are members and join nearly
all copies.  Where a band still holds several components, the members outside
the largest are compared with all others, block by block inside tasks, so no
link between components is lost and only links that join them become rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalscope.llm.components import components
from vitalscope.llm.words import Words, blobs, lists, mix, rolling, slices
from vitalscope.sources.storage import saved

SHINGLE = 5
#: Similarity from which two documents are linked, in percent.
PERCENT = 75
HASHES, BANDS, BATCH = 128, 32, 32
#: Classes of one band that are compared with each other in one task.
BLOCK = 1024
#: Chance at which a pair's similarity may still reach the threshold when it is given up.
MISS = 1e-7

_DESCRIBED = ("doc_id bigint, n_shingles bigint, key1 bigint, key2 bigint, signature binary, bands array<bigint>")


def _shingles(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes, repeats included, and their bounds by document."""
    at, hashes = words.windows(SHINGLE)
    owner = words.documents()[at]
    short = np.flatnonzero((words.counts > 0) & (words.counts < SHINGLE))
    if len(short):
        whole = [rolling(words.hashes[words.first[i]:words.first[i + 1]], int(words.counts[i]))[0] for i in short]
        order = np.argsort(np.concatenate([owner, short]), kind="stable")
        hashes = np.concatenate([hashes, np.array(whole, np.uint64)])[order]
        owner = np.concatenate([owner, short])[order]
    return hashes, np.searchsorted(owner, np.arange(len(words.counts) + 1))


def _distinct(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingles of every document, and their bounds."""
    parts = [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
    return np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])])


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
    return total[bounds[1:]] - total[bounds[:-1]]


def _keys(sets: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """128 bits that equal sets share."""
    return (_sums(mix(sets), bounds).view(np.int64),
            _sums(mix(sets ^ np.uint64(0xA5A5A5A5A5A5A5A5)), bounds).view(np.int64))


def _signatures(sets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """MinHash values, one row for each non-empty set."""
    rng = np.random.default_rng(7)
    times = rng.integers(0, 1 << 31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    plus = rng.integers(0, 1 << 32, HASHES, dtype=np.uint32)
    short = (sets >> np.uint64(32)).astype(np.uint32)
    starts = bounds[:-1][np.diff(bounds) > 0]
    out = np.empty((len(starts), HASHES), np.uint32)
    for j in range(HASHES):
        out[:, j] = np.minimum.reduceat(short * times[j] + plus[j], starts)
    return out


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        sets, bounds = _distinct(*_shingles(Words(batch.column("text"), lower=True)))
        full = np.diff(bounds) > 0
        key1, key2 = _keys(sets, bounds)
        signatures = _signatures(sets, bounds) if full.any() else np.empty((0, HASHES), np.uint32)
        rows = signatures.reshape(-1, BANDS, HASHES // BANDS).astype(np.uint64)
        bands = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), rows.shape[:2])
        for j in range(rows.shape[2]):
            bands = mix(bands * np.uint64(0x9E3779B97F4A7C15) + rows[:, :, j])
        ends = np.concatenate([[0], np.cumsum(full)])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").cast(pa.int64()), pa.array(np.diff(bounds)), pa.array(key1), pa.array(key2),
             blobs(signatures.ravel(), ends * HASHES), lists(bands.ravel().view(np.int64), ends * BANDS, pa.int64())],
            ["doc_id", "n_shingles", "key1", "key2", "signature", "bands"])


def _describe_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        sets, bounds = _distinct(*_shingles(Words(batch.column("text"), lower=True)))
        key1, key2 = _keys(sets, bounds)
        yield pa.RecordBatch.from_arrays([pa.array(key1), pa.array(key2), blobs(sets, bounds)], ["key1", "key2", "shingles"])


@cache
def least_matches(compared: int, percent: int = PERCENT, miss: float = MISS) -> int:
    """Fewest equal hashes out of ``compared`` with which a pair is kept.

    With a uniform prior the similarity given m matches follows
    Beta(m + 1, compared - m + 1); its upper tail is a binomial sum.
    """
    t, n = percent / 100, compared + 1
    below = 0.0
    for m in range(compared + 1):
        below += comb(n, m) * t ** m * (1 - t) ** (n - m)
        if below >= miss:
            return m
    return compared


def _promising(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare signatures batch by batch, dropping pairs as soon as they can go."""
    for batch in batches:
        left, right = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint32).reshape(-1, HASHES)
                       for c in ("signature_a", "signature_b"))
        alive, matches = np.arange(batch.num_rows), np.zeros(batch.num_rows, np.int64)
        for end in range(BATCH, HASHES + 1, BATCH):
            matches[alive] += (left[alive, end - BATCH:end] == right[alive, end - BATCH:end]).sum(1)
            alive = alive[matches[alive] >= least_matches(end)]
        kept = batch.select(["a", "b"]).take(pa.array(alive))
        yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(matches[alive])], ["a", "b", "matches"])


def _confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep pairs whose full sets reach the threshold."""
    for batch in batches:
        keep = []
        for x, y in zip(batch.column("shingles_a"), batch.column("shingles_b")):
            x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
            both = np.concatenate([x, y])
            both.sort()
            common = int(np.count_nonzero(both[1:] == both[:-1]))
            keep.append(100 * common >= PERCENT * (len(both) - common))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _beside(pairs: DataFrame, table: DataFrame, column: str) -> DataFrame:
    """Add ``column`` of both ends of every pair."""
    for end in ("a", "b"):
        pairs = pairs.join(table.select(F.col("node").alias(end), F.col(column).alias(f"{column}_{end}")), end)
    return pairs


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Near-duplicate group of every row of ``docs(doc_id, text, ...)``.

    Returns ``doc_id``, ``n_shingles`` (distinct shingles), ``component_id``
    (smallest doc_id of the group, the document's own if it is alone),
    ``kept`` (doc_id = component_id) and ``set_size``, the rows with exactly
    this document's shingles.  A-Z count as lower case.  A text of one to four
    words is one shingle; a null text or one without words has none and is
    alone.  Repeated rows give repeated results, a null doc_id never names a
    group, and other columns are ignored.
    """
    described = saved(docs.select("doc_id", "text").mapInArrow(_describe, _DESCRIBED)
                      .withColumn("row", F.monotonically_increasing_id()), "signatures")
    classes = saved(described.where("n_shingles > 0").groupBy("key1", "key2").agg(
        F.min("row").alias("node"), F.min("doc_id").alias("lowest"), F.count(F.lit(1)).alias("set_size")), "classes")
    members = classes.select("node").join(described.withColumnRenamed("row", "node"), "node")
    banded = members.select("node", F.explode("bands").alias("band"))
    shared = saved(banded.join(banded.groupBy("band").agg(F.count(F.lit(1)).alias("n"), F.min("node").alias("first"))
                               .where("n > 1"), "band").select("band", "node", "first", "n"), "bands")
    signed = saved(members.join(shared.select("node").distinct(), "node", "left_semi")
                   .select("node", "doc_id", "key1", "key2", "n_shingles", "signature"), "candidates")
    sets = docs.select("doc_id", "text").join(
        signed.select(F.col("doc_id").alias("_id")).distinct(), F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi")
    sets = saved(sets.mapInArrow(_describe_sets, "key1 bigint, key2 bigint, shingles binary")
                 .join(signed.select("node", "key1", "key2"), ["key1", "key2"])
                 .groupBy("node").agg(F.first("shingles").alias("shingles")), "shingles")

    def promising(pairs: DataFrame) -> DataFrame:
        near = _beside(pairs.distinct(), signed, "n_shingles").where(
            f"100 * least(n_shingles_a, n_shingles_b) >= {PERCENT} * greatest(n_shingles_a, n_shingles_b)")
        return _beside(near.select("a", "b"), signed, "signature").mapInArrow(_promising, "a bigint, b bigint, matches bigint")

    def confirmed(pairs: DataFrame) -> DataFrame:
        return _beside(pairs.select("a", "b"), sets, "shingles").mapInArrow(_confirmed, "a bigint, b bigint")

    stars = promising(shared.where("node <> first").select(F.col("node").alias("a"), F.col("first").alias("b")))
    best = stars.groupBy("a").agg(F.max_by("b", F.struct("matches", "b")).alias("b"))
    groups = components(confirmed(best))
    # Deal each band's members into random slots of about four and compare within them.
    dealt = _apart(shared, groups).withColumn("slot", F.pmod(F.xxhash64("node"), F.ceil(F.col("n") / 4)))
    groups = _merged(groups, confirmed(promising(_crossing(dealt))))
    groups = _merged(groups, _linked_in_bands(_apart(shared, groups), signed, sets))
    return _named(described, classes, groups)


def _merged(groups: DataFrame, links: DataFrame) -> DataFrame:
    """Components after further links; those that no link touches stay as they are."""
    return components(groups.toDF("a", "b").union(links))


def _crossing(dealt: DataFrame) -> DataFrame:
    """Pairs of one slot that lie in different components."""
    return dealt.alias("x").join(dealt.alias("y"), F.expr("x.band = y.band and x.slot = y.slot and x.component < y.component")).select(
        F.col("x.node").alias("a"), F.col("y.node").alias("b"))


def _linked_in_bands(apart: DataFrame, signed: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between components within each band, as few as join them.

    Members outside a band's largest component are held against all members, in
    blocks of bounded size.  So a band of copies with a few strangers costs as
    much as it has members, times the strangers' blocks.
    """
    sizes = apart.groupBy("band", "component").agg(F.count(F.lit(1)).alias("size"))
    plan = sizes.groupBy("band").agg(F.sum("size").alias("all"), F.max(F.struct("size", "component")).alias("largest")).select(
        "band", F.col("largest.component").alias("main"), F.ceil(F.col("all") / BLOCK).cast("int").alias("columns"),
        F.ceil((F.col("all") - F.col("largest.size")) / BLOCK).cast("int").alias("rows"))
    members = apart.select("band", "node", "component").join(plan, "band").select(
        "*", (F.col("component") != F.col("main")).alias("outside"), F.pmod(F.xxhash64("node"), F.col("columns")).cast("int").alias("column"),
        F.pmod(F.xxhash64("node", F.lit(1)), F.col("rows")).cast("int").alias("row"))
    who = ["band", "node", "component", "outside"]
    answering = members.select(*who, "row", F.explode(F.expr("sequence(0, rows - 1)")).alias("i"), F.col("column").alias("j")).where(
        "not outside or i <> row").select(*who, "i", "j", F.lit(False).alias("asks"), F.lit(True).alias("answers"))
    asking = members.where("outside").select(*who, "column", F.col("row").alias("i"), F.explode(F.expr("sequence(0, columns - 1)")).alias("j")).select(
        *who, "i", "j", F.lit(True).alias("asks"), (F.col("j") == F.col("column")).alias("answers"))
    sent = answering.union(asking).join(signed.select("node", "signature"), "node").join(sets, "node").select(
        *who, "i", "j", "asks", "answers", "signature", "shingles")
    return sent.groupBy("band", "i", "j").applyInArrow(_compare_blocks, "a bigint, b bigint")


def _compare_blocks(table: pa.Table) -> pa.Table:
    """Links between rows that ask and rows that answer; components once joined aren't compared again."""
    node, component, outside, asks, answers = (table[c].to_numpy() for c in ("node", "component", "outside", "asks", "answers"))
    component = component.copy()
    signatures = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint32).reshape(-1, HASHES)
    shingles = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["shingles"]]
    sizes = np.array([len(x) for x in shingles])
    pairs = []
    for x in np.flatnonzero(asks):
        # Two rows from outside the largest component meet twice; the lower one asks.
        others = np.flatnonzero(answers & (component != component[x]) & (~outside | (node > node[x])))
        matches = np.zeros(len(node), np.int64)
        for end in range(BATCH, HASHES + 1, BATCH):
            matches[others] += (signatures[others, end - BATCH:end] == signatures[x, end - BATCH:end]).sum(1)
            others = others[matches[others] >= least_matches(end)]
        for y in others:
            if component[y] == component[x]:
                continue
            place = np.minimum(np.searchsorted(shingles[x], shingles[y]), sizes[x] - 1)
            common = int(np.count_nonzero(shingles[x][place] == shingles[y]))
            if 100 * common >= PERCENT * (sizes[x] + sizes[y] - common):
                pairs.append((node[x], node[y]))
                component[component == component[y]] = component[x]
    return pa.table([pa.array([p[k] for p in pairs], pa.int64()) for k in (0, 1)], ["a", "b"])


def _apart(shared: DataFrame, groups: DataFrame) -> DataFrame:
    """Members, with their component so far, of bands that hold several components."""
    placed = shared.select("band", "node", "n").join(groups, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    mixed = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    return saved(placed.join(mixed.select("band"), "band", "left_semi"), "bands")


def _named(described: DataFrame, classes: DataFrame, groups: DataFrame) -> DataFrame:
    placed = classes.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    lowest = placed.groupBy("component").agg(F.min("lowest").alias("component_id"))
    placed = placed.join(lowest, "component").select("key1", "key2", "component_id", "set_size")
    rows = described.select("doc_id", "n_shingles", "key1", "key2")
    full = rows.where("n_shingles > 0").join(placed, ["key1", "key2"]).select(
        "doc_id", "n_shingles", "component_id", "set_size")
    alone = rows.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"), F.lit(1).cast("bigint").alias("set_size"))
    return full.union(alone).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False))).select(
        "doc_id", "n_shingles", "component_id", "kept", "set_size")


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each group of near-duplicate texts, that of the lowest doc_id.

    Rows are told apart by doc_id and text together, so different texts under
    one doc_id all stay and copies without a doc_id don't.  A row without a
    doc_id stays only if no row of its group has one.
    """
    row = F.xxhash64("doc_id", F.isnull("doc_id"), "text", F.isnull("text"))
    groups = near_duplicates(docs.select(row.alias("doc_id"), "text")).select(F.col("doc_id").alias("_row"), "component_id").distinct()
    named = docs.select(row.alias("_row"), "doc_id").distinct().join(groups, "_row")
    first = named.groupBy("component_id").agg(F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "_row")).alias("first"))
    kept = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("_whole"), row.alias("_row")).join(
        first.select("first._row"), "_row", "left_semi")
    return kept.dropDuplicates(["_row"]).select("_whole.*")
