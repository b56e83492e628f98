import random

from pyspark.sql import functions as F

from vitalscope.llm.mixing import BUCKETS, mixed, mixed_sizes, sized

SCHEMA = "doc_id bigint, text string, source string, size string, target string"


def wanted(sizes):
    """Targets by sharing the excess again and again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    target, open_, left = {}, set(names), float(sum(sizes.values()))
    while open_:
        level = left / sum(weight[s] for s in open_)
        over = {s for s in open_ if level * weight[s] > 3 * sizes[s]}
        if not over:
            return target | {s: level * weight[s] for s in open_}
        target |= {s: 3.0 * sizes[s] for s in over}
        left -= sum(3.0 * sizes[s] for s in over)
        open_ -= over
    return target


def test_sources_come_near_their_targets(spark):
    rng = random.Random(2)
    names = ["b", "a", "é", "Z", None, "tiny", "c", "empty"]
    rows = [(i, "w " * rng.randrange(1, 40), rng.choices(names[:7], [70, 20, 9, 9, 9, 1, 5])[0], None, None) for i in range(3000)]
    rows += [(9000, None, "empty", None, None), (9001, "", "b", None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = mixed_sizes(docs).collect()
    sizes = {s: sum(len((t or "").split()) for _, t, x, *_ in rows if x == s) for s in names}
    target = wanted(sizes)
    assert {r.doc_id: r["size"] for r in got} == {i: len((t or "").split()) for i, t, *_ in rows}
    for s in names:
        own = [r for r in got if r.source == s]
        assert all(r.source_size == sizes[s] and abs(r.target - target[s]) < 1e-6 for r in own)
        assert all(r.taken <= 3 * r["size"] for r in own)
        assert abs(sum(r.taken for r in own) - target[s]) <= 20
    assert {r.doc_id: r.taken for r in mixed_sizes(docs.repartition(7)).collect()} == {r.doc_id: r.taken for r in got}
    taken = mixed(docs.drop("size", "target"))
    assert taken.columns == ["doc_id", "text", "source", "copies"]
    assert {r.doc_id: r.copies for r in taken.collect()} == {r.doc_id: r.taken // r["size"] for r in got if r.taken}


def test_no_documents_give_no_mix(spark):
    assert mixed_sizes(spark.createDataFrame([], SCHEMA)).count() == 0
    assert mixed_sizes(spark.createDataFrame([(1, None, None, None, None)], SCHEMA).union(
        spark.createDataFrame([(1, None, None, None, None)], SCHEMA))).count() == 2


def test_taken_documents_come_first_in_a_plain_sort(spark):
    """Source b holds symbols only, so that its keys spread ten times as wide."""
    rng = random.Random(4)
    rows = [(i, ("## " if i % 3 == 1 else "w ") * rng.randrange(1, 30), "abc"[i % 3], None, None) for i in range(6000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    keys = sized(docs.select("doc_id", "text", "source")).collect()
    taken = {r.doc_id: r for r in mixed_sizes(docs).collect()}
    for source in "abc":
        own = sorted((r for r in keys if r.source == source), key=lambda r: r._key)
        source_size, target = taken[own[0].doc_id].source_size, taken[own[0].doc_id].target
        epochs = int(target // source_size)
        rest, running = target - epochs * source_size, 0
        for r in own:
            running += r["size"]
            assert taken[r.doc_id].taken == r["size"] * (epochs + (running - r["size"] / 2 <= rest))


def test_no_bucket_of_keys_is_crowded(spark):
    """Texts made up for the test with every share of symbols."""
    for symbols in (0, 3, 5, 7, 8, 9, 10):
        docs = spark.range(200_000).selectExpr("id as doc_id", f"repeat('w ', {10 - symbols}) || repeat('# ', {symbols}) as text", "'s' as source")
        parts = sized(docs).groupBy(F.expr(f"_bucket * 64 div {BUCKETS}")).count()
        assert parts.agg(F.max("count")).first()[0] < 2.5 / 64 * 200_000
