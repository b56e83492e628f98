import random

import numpy as np
import pytest

from vitalscope.llm import near_duplicates as module
from vitalscope.llm.components import components
from vitalscope.llm.near_duplicates import keep_one_of_each_group, least_matches, near_duplicates

SCHEMA = "doc_id bigint, text string, lang string, node string, band string"


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) > 4 else {tuple(words)} - {()}


def brute_force(rows):
    """component_id by comparing every pair of documents."""
    sets = {i: shingles(t) for i, t in rows}
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if group[a] < group[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[b] = group[a]
                    changed = True
    return {i: (len(sets[i]), group[i]) for i in sets}


def made_up_rows():
    """Texts made up for the test: copies with a few changed words, chains of them, and odd ones."""
    rng = random.Random(3)
    rows = []
    for _ in range(12):
        words = [f"w{rng.randrange(4000)}" for _ in range(rng.choice([6, 40, 120]))]
        for _ in range(rng.choice([1, 2, 9])):
            rows.append(" ".join(words))
            if rng.random() < 0.8:
                words = list(words)
                words[rng.randrange(len(words))] = f"x{rng.randrange(99)}"
    rows += [None, "", " \n\t", "one", "One", "one two three four", "one two three  FOUR", "é è", "É è", "same " * 300, "same " * 200]
    rng.shuffle(rows)
    return [(i * 3, t) for i, t in enumerate(rows)]


def test_groups_equal_comparing_every_pair(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, "en", "n", "b") for i, t in rows], SCHEMA)
    got = near_duplicates(docs).collect()
    want = brute_force(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == want
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)
    kept = keep_one_of_each_group(docs.union(docs))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i, (_, c) in want.items() if i == c)


def test_missing_ids_and_an_empty_table(spark):
    rows = [(None, "a b c d e f", None, None, None), (4, "a b c d e f", None, None, None), (None, None, None, None, None)]
    got = {(r.doc_id, r.component_id, r.kept) for r in near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {(None, 4, False), (4, 4, True), (None, None, False)}
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    rows = [(1, "a b c d e f"), (1, "u v w x y z"), (None, "k l m n o p"), (None, "K l m n o p"), (None, "a b c d e f"), (2, "A b c d e f")]
    kept = keep_one_of_each_group(spark.createDataFrame([(*r, None, None, None) for r in rows], SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.text.lower()) for r in kept) == [(0, "k l m n o p"), (1, "a b c d e f"), (1, "u v w x y z")]


def test_fewest_matches_keep_pairs_at_the_threshold():
    assert [least_matches(n) for n in (32, 128)] == sorted(least_matches(n) for n in (32, 128))
    assert least_matches(128) < 0.75 * 128


@pytest.mark.parametrize(("block", "joined"), [(8, 0), (8, 50), (100, 0)])
def test_blocks_of_a_band_find_all_groups(spark, monkeypatch, block, joined):
    """One band of 70 sets, of which the first ``joined`` are one component already."""
    monkeypatch.setattr(module, "BLOCK", block)
    rng, sets = random.Random(5), []
    for k in range(70):
        base = sets[rng.randrange(len(sets))] if k > 3 and k % 4 else [rng.getrandbits(64) for _ in range(60)]
        sets.append([rng.getrandbits(64) if rng.random() < 0.08 else x for x in base])
    sets = [np.unique(np.array(s, np.uint64)) for s in sets]
    signatures = module._signatures(np.concatenate(sets), np.cumsum([0] + [len(s) for s in sets]))
    signed = spark.createDataFrame([(i, bytearray(x.tobytes())) for i, x in enumerate(signatures)], "node bigint, signature binary")
    shingles = spark.createDataFrame([(i, bytearray(x.tobytes())) for i, x in enumerate(sets)], "node bigint, shingles binary")
    group = {i: 0 if i < joined else i for i in range(70)}
    apart = spark.createDataFrame([(1, i, c) for i, c in group.items()], "band bigint, node bigint, component bigint")
    links = module._linked_in_bands(apart, signed, shingles)
    if block > 70:  # one task, whose links form trees
        assert links.count() < 70
    got = {r.node: r.component for r in components(apart.selectExpr("node as a", "component as b").union(links)).collect()}
    for _ in range(70):
        for a in range(70):
            for b in range(a):
                common = len(np.intersect1d(sets[a], sets[b])) if group[a] != group[b] else 0
                if 100 * common >= 75 * (len(sets[a]) + len(sets[b]) - common):
                    low, high = sorted((group[a], group[b]))
                    group = {i: low if c == high else c for i, c in group.items()}
    assert {i: got.get(i, i) for i in group} == group
    assert 1 < len(set(group.values())) < 70
