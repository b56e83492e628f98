import random
import zlib
from collections import Counter, defaultdict
from math import log10

import numpy as np

from vitalscope.llm import language_model



class Restaurant:
    """Customers seated one after another, as the model is defined."""

    def __init__(self, level, parent, rng):
        self.discount, self.strength = language_model.DISCOUNT[level], language_model.STRENGTH[level]
        self.parent, self.rng, self.tables, self.customers, self.n = parent, rng, defaultdict(list), 0, 0

    def above(self, word):
        return self.parent.chance(word) if isinstance(self.parent, Restaurant) else self.parent

    def chance(self, word):
        own = self.tables.get(word, [])
        new = (self.strength + self.discount * self.n) * self.above(word)
        return (sum(own) - self.discount * len(own) + new) / (self.strength + self.customers)

    def add(self, word):
        own = self.tables[word]
        new = (self.strength + self.discount * self.n) * self.above(word)
        at = self.rng.choices(range(len(own) + 1), [*(x - self.discount for x in own), new])[0]
        self.customers += 1
        if at < len(own):
            own[at] += 1
            return
        own.append(1)
        self.n += 1
        if isinstance(self.parent, Restaurant):
            self.parent.add(word)

    def remove(self, word):
        own = self.tables[word]
        at = self.rng.choices(range(len(own)), own)[0]
        self.customers -= 1
        own[at] -= 1
        if not own[at]:
            own.pop(at)
            self.n -= 1
            if isinstance(self.parent, Restaurant):
                self.parent.remove(word)


SCHEMA = "doc_id bigint, text string, score string, page string"


def test_scores_on_held_out_texts(spark, monkeypatch):
    """Texts made up for the test in which the ending of a word decides the next word."""
    monkeypatch.setattr(language_model, "BUCKET_BYTES", 30_000)
    monkeypatch.setattr(language_model, "PAGE_BYTES", 20_000)
    rng = random.Random(6)
    words = [[f"{a}{i}{b}" for i in range(40)] for a, b in (("x", "ka"), ("y", "to"), ("Z", "mi"))]
    rows = []
    for i in range(600):
        text = [words[k % 3][int(rng.paretovariate(1)) % 40] for k in range(rng.randrange(60))]
        rows.append((i, " ".join(text), "s", "p"))
    rows += [(900, None, None, None), (901, "", None, None), (902, "never seen", None, None), (None, "x1ka", None, None)]
    got = {r.doc_id: r for r in language_model.scored(spark.createDataFrame(rows, SCHEMA)).collect()}
    held = {i: zlib.crc32(str(i if i is not None else "").encode()) % 10 == 0 for i, *_ in rows}
    tokens = {i: [*(t or "").lower().split(), None] for i, t, *_ in rows}
    count = Counter(t for i, ts in tokens.items() if not held[i] for t in ts)
    total = sum(count.values())
    assert len(got) == len(rows)
    for i, ts in tokens.items():
        r = got[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[i], len(ts), sum(t in count for t in ts), total)
        assert abs(r.base_score - sum(log10((count[t] + 0.1) / (total + 0.1 * (len(count) + 1))) for t in ts)) < 1e-6
        assert r.score < 0
    unseen = [r for i, r in got.items() if held[i]]
    assert len(unseen) > 20 and sum(r.score for r in unseen) > 0.85 * sum(r.base_score for r in unseen)


def test_the_preceding_word_counts_not_only_its_ending(spark):
    """Texts made up for the test in which each word decides the next one and all end alike."""
    rng, rows = random.Random(7), []
    for i in range(400):
        start = rng.randrange(50)
        rows.append((i, " ".join(f"w{(start + 7 * k) % 50}ka" for k in range(20)), "s", "p"))
    unseen = language_model.scored(spark.createDataFrame(rows, SCHEMA)).where("held_out").collect()
    assert len(unseen) > 20 and sum(r.score for r in unseen) > 0.5 * sum(r.base_score for r in unseen)


def test_scores_come_near_those_of_a_sequential_sampler(spark, monkeypatch):
    """Texts made up for the test: each word prefers a few successors."""
    monkeypatch.setattr(language_model, "BUCKET_BYTES", 8_000)
    monkeypatch.setattr(language_model, "PAGE_BYTES", 5_000)
    rng, texts = random.Random(8), {}
    words = [f"w{i}{end}" for i in range(30) for end in ("ka", "to", "mi")]
    for i in range(300):
        at, text = rng.randrange(90), []
        for _ in range(rng.randrange(5, 25)):
            text.append(words[at])
            at = (7 * at + int(rng.paretovariate(1.2))) % 90
        texts[i] = text
    held = {i for i in texts if zlib.crc32(str(i).encode()) % 10 == 0}
    pairs = {i: list(zip([None, *text], [*text, None])) for i, text in texts.items()}
    learnt = [pair for i in texts if i not in held for pair in pairs[i]]
    root = Restaurant(2, 1 / (len({w for _, w in learnt}) + 1), rng)
    endings = {end: Restaurant(1, root, rng) for end in (None, "ka", "to", "mi")}
    contexts = {w: Restaurant(0, endings[w and w[-2:]], rng) for w in [None, *words]}
    for context, word in learnt:
        contexts[context].add(word)
    chances = Counter()
    for sweep in range(12):
        for context, word in learnt:
            contexts[context].remove(word)
            contexts[context].add(word)
        if sweep >= 4:
            for context, word in {pair for i in held for pair in pairs[i]}:
                chances[context, word] += contexts[context].chance(word) / 8
    rows = [(i, " ".join(text), None, None) for i, text in texts.items()]
    got = {r.doc_id: r.score for r in language_model.scored(spark.createDataFrame(rows, SCHEMA)).collect()}
    plain = {i: sum(log10(chances[pair]) for pair in pairs[i]) for i in held}
    assert abs(sum(got[i] for i in held) / sum(plain.values()) - 1) < 0.02
    assert all(abs(got[i] / plain[i] - 1) < 0.1 for i in held)


def test_no_documents(spark):
    assert language_model.scored(spark.createDataFrame([], SCHEMA)).count() == 0


def test_tables_follow_one_customer_at_a_time():
    rng, n, c, pull, discount = np.random.default_rng(1), 3000, 400, 3.0, 0.6
    plain = []
    for _ in range(600):
        t = 1
        for seated in range(1, c):
            t += rng.random() < pull / (pull + seated - discount * t)
        plain.append(t)
    fast = language_model.seat(np.full(n, c), np.full(n, pull), discount, rng)
    assert abs(np.mean(plain) - fast.mean()) < 0.5
    assert language_model.seat(np.array([0, 1]), np.ones(2), 0.5, rng).tolist() == [0, 1]
