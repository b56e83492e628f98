import random
import re
from collections import Counter, defaultdict

import pytest

from vitalscope.llm.divergence import _pairs, divergences

SCHEMA = "text string, lang string, source string, term string, p string, block string"


def audit(rows, least, top):
    """The same audit with whole vocabularies."""
    groups, holders = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source, *_ in rows:
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        groups[lang or "", source or ""].update(terms)
        holders[lang or ""].update(set(terms))
    out = set()
    for lang in holders.keys() | {g[0] for g in groups}:
        kept = [t for t, n in holders[lang].items() if n >= least]
        own = {s: c for (g, s), c in groups.items() if g == lang}

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 2) // (total + 2 * len(kept)) for t in kept}

        p = {s: shares(c) for s, c in own.items()}
        q = shares(sum(own.values(), Counter()))
        for s in own:
            pairs = [(-sum((p[s][t] - p[o][t])**2 // (p[s][t] + p[o][t]) for t in kept), o.encode()) for o in own if o != s]
            terms = [(-((p[s][t] - q[t])**2 // (p[s][t] + q[t])), t.encode()) for t in kept if own[s][t] and p[s][t] > q[t]]
            for part, items in ("pair", sorted(pairs)), ("term", sorted(terms)[:top]):
                out |= {(lang, s, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(items)}
    return out


@pytest.mark.parametrize("blocks", [{}, {"group_block": 2, "term_block": 7}])
def test_audit_equals_whole_vocabularies(spark, blocks):
    rng = random.Random(13)
    words = [a + b for a in ("Ab", "é", "漢", "Zz", "x") for b in ("", "a", "É", "bb", "-", "9q", "ß", "\x00c")]
    rows = []
    for i in range(600):
        source = rng.choice(["s1", "s2", "S3", "é", None, "s5", "s6"])
        start = hash_of(source) % 20
        text = " ".join(rng.choices(words[start:start + 20] + words[:5], k=rng.randrange(30)))
        rows.append((text, rng.choice(["en", "en", "de", None]), source, "x", "x", "x"))
    rows += [("", "fr", "only", None, None, None), (None, "fr", "other", None, None, None), ("rare", "xx", "alone", None, None, None),
             ("1 2 3", "en", "no terms", None, None, None), ("ab " * 300_000, "en", "s1", None, None, None)] + rows[:20]
    got = divergences(spark.createDataFrame(rows, SCHEMA).repartition(5), 10, 4, **blocks)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    got = [tuple(r) for r in got.collect()]
    assert len(got) == len(set(got)) and set(got) == audit(rows, 10, 4)


def test_pairs_add_up_in_whatever_order_sources_come(spark):
    """Every other term comes from the second source first."""
    held = [(source, f"t{i}", 10 + i if source == "a" else 40) for i in range(12) for source in ("ab" if i % 2 else "ba")]
    shares = spark.createDataFrame([*held, ("a", "", 1), ("b", "", 1)], "source string, term string, p bigint").coalesce(1).selectExpr(
        "'en' as lang", "*", "0L as block", "1L as blocks", "6L as term_blocks")
    groups = spark.createDataFrame([("en", 12)], "lang string, v bigint")
    value = sum((30 - i)**2 // (50 + i) for i in range(12))
    assert sorted(tuple(r) for r in _pairs(shares, groups).collect()) == [("en", "a", "pair", "b", value, 1), ("en", "b", "pair", "a", value, 1)]


def hash_of(name):
    return sum((name or "").encode())


def test_no_documents_have_no_groups(spark):
    assert divergences(spark.createDataFrame([], SCHEMA)).count() == 0
