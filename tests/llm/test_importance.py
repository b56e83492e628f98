import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

from vitalscope.llm import importance

SCHEMA = "doc_id bigint, text string, place string, rank string"


def features(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return len(words), [crc32(f.encode()) % 10_000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def drawn(rows, target):
    """The same draw, one document after the other."""
    corpus, wanted = Counter(), Counter()
    for _, text in rows:
        corpus.update(features(text)[1])
    for text in target:
        wanted.update(features(text)[1])
    total, wanted_total = sum(corpus.values()), sum(wanted.values())
    out, able = {}, []
    for i, text in rows:
        n_words, found = features(text)
        gain = sum(math.floor(1000 * math.log((wanted[b] + 1) * (total + 10_000) / ((corpus[b] + 1) * (wanted_total + 10_000)))) for b in found)
        weight = gain // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out[i] = [len(found), weight, score, None]
        able += [(-score, i)] if n_words >= 20 else []
    for rank, (_, i) in enumerate(sorted(able)[:25 * len(able) // 100]):
        out[i][3] = rank + 1
    return {i: tuple(v) for i, v in out.items()}


def test_draw_equals_a_plain_one(spark, monkeypatch):
    rng = random.Random(5)
    words = ["Red", "grün", "BLUE", "x1", "漢字", "a", "É", "the", "Å", "9"]
    gaps = [" ", "\n", ", ", "\x00", "-", "\x7f", " "]
    texts = ["".join(rng.choice(words) + rng.choice(gaps) for _ in range(rng.randrange(60))) for _ in range(300)]
    texts += ["", None, "...", "the " * 400_000, "x" * 300_000, "red blue " * 10, "red blue " * 10]
    rows = list(enumerate(texts))
    target = ["red blue x1 " * 9, None, "", "the Å 9"]
    docs = spark.createDataFrame([(i, t, "p", "r") for i, t in rows], SCHEMA).repartition(5)
    got = importance.resampled(docs, spark.createDataFrame([(t,) for t in target], "text string"))
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == drawn(rows, target)


def test_odd_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert importance.resampled(none, none).count() == 0
    same = spark.createDataFrame([(None, "a b " * 20, None, None)] * 4 + [(1, None, None, None)] * 2, SCHEMA)
    got = importance.resampled(same, none).collect()
    assert len(got) == 6 and [r["rank"] for r in got if r["rank"]] == [1]
