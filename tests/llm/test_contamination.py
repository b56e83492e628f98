import random

import numpy as np

from vitalscope.llm import contamination

SCHEMA = "doc_id bigint, text string, item_id string, coverage string"


def plain_tiles(item, text):
    """Greedy string tiling by trying every pair of positions."""
    mine, theirs, tiles = [True] * len(item), [True] * len(text), []
    while True:
        best = (0, 0, 0)
        for i in range(len(item)):
            for j in range(len(text)):
                n = 0
                while i + n < len(item) and j + n < len(text) and mine[i + n] and theirs[j + n] and item[i + n] == text[j + n]:
                    n += 1
                best = max(best, (n, -i, -j))
        n, i, j = best[0], -best[1], -best[2]
        if n < contamination.TILE:
            return tiles
        mine[i:i + n] = theirs[j:j + n] = [False] * n
        tiles.append((i, j, n))


def seeds(words):
    return np.array([hash(tuple(words[i:i + 5])) & (2 ** 63 - 1) for i in range(len(words) - 4)], np.uint64)


def test_tiles_equal_plain_tiling():
    rng = random.Random(2)
    for case in range(90):
        letters = "ab" if case % 3 else "abcdefgh"
        item = [rng.choice(letters) for _ in range(rng.randrange(5, 40))]
        text = [rng.choice(letters) for _ in range(rng.randrange(5, 50))]
        for _ in range(rng.randrange(4)):
            a = rng.randrange(len(item))
            text[rng.randrange(len(text)):0] = item[a:a + rng.randrange(5, 20)]
        found = seeds(text)
        places = np.flatnonzero(np.isin(found, seeds(item)))
        assert contamination.tile(seeds(item), places, found[places]) == plain_tiles(item, text)


def test_repetitive_texts_take_memory_by_length():
    item, text = np.zeros(300_000, np.uint64), np.zeros(1_000_000, np.uint64)
    assert contamination.tile(item, np.arange(len(text)), text) == [(0, 0, 300_004)]


def test_pairs_equal_plain_tiling_of_all_pairs(spark):
    rng = random.Random(9)
    phrase = "which of the following statements is true".split()
    items = [phrase + [f"w{rng.randrange(400)}" for _ in range(rng.randrange(0, 30))] for _ in range(8)]
    texts = []
    for k in range(20):
        text = [f"w{rng.randrange(400)}" for _ in range(20)] + phrase * (k % 3)
        for _ in range(k % 4):
            part = rng.choice(items)
            a = rng.randrange(len(part))
            text += part[a:a + rng.randrange(5, 30)]
        texts.append(text)
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id bigint, text string")
    bench = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id bigint, text string")
    want = {}
    for i, text in enumerate(texts):
        for j, item in enumerate(items):
            tiles = plain_tiles(item, text)
            if 2 * sum(n for _, _, n in tiles) >= len(item):
                want[i, j] = len(tiles)
    assert want
    assert {(r.doc_id, r.item_id): r.n_tiles for r in contamination.contaminated(docs, bench).collect()} == want


def test_whole_reordered_and_partial_items(spark):
    rng = random.Random(4)

    def words(n):
        return [f"w{rng.randrange(10 ** 6)}" for _ in range(n)]

    items = [words(n) for n in (30, 40, 12, 4, 60)]
    a, b, c, d, e = items
    texts = {
        0: words(50) + a + words(20),
        1: b[20:] + words(9) + b[:20],  # in another order
        2: e[:10] + words(100),  # a sixth of an item
        3: words(3) + [w.upper() + "," for w in c],
        4: d + words(8),  # too short to tell
        5: words(200),
        6: a + b,
    }
    docs = spark.createDataFrame([(i, " ".join(t), "x", "y") for i, t in texts.items()] + [(8, None, None, None), (9, "", None, None), (None, " ".join(a), None, None)], SCHEMA)
    bench = spark.createDataFrame([(i, " ".join(t), 5) for i, t in enumerate(items)] + [(7, None, 5), (8, "", 5)], "item_id int, text string, doc_id int")
    got = {(r.doc_id, r.item_id): (round(r.coverage, 3), r.n_tiles) for r in contamination.contaminated(docs, bench).collect()}
    assert got == {(0, 0): (1, 1), (1, 1): (1, 2), (3, 2): (1, 1), (6, 0): (1, 1), (6, 1): (1, 1), (None, 0): (1, 1)}
    clean = contamination.without_contaminated(docs, bench)
    assert clean.columns == docs.columns and sorted(r.doc_id for r in clean.collect()) == [2, 4, 5, 8, 9]
    assert contamination.contaminated(docs, bench.limit(0)).count() == 0
    assert contamination.contaminated(docs.limit(0), bench).count() == 0
