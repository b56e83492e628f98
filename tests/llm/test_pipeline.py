import random

import corpus_pipeline

NAMES = ["epochs", "rest", "size", "taken", "copies_made", "_id", "_key", "_row", "_secrets", "cut_key", "component_id", "_whole", "kept", "n_words"]


def test_stages_keep_columns_of_any_name(spark, scratch):
    """Documents and credentials are made up for the test."""
    rng = random.Random(4)
    stops = "the of and to in a is that for it".split()

    def prose(i):
        return " ".join(rng.choice(stops) if k % 3 else f"word{rng.randrange(10**6)}" for k in range(60)) + f" token=abcdef{i:04d}"

    texts = [prose(i) for i in range(60)]
    item = " ".join(f"question{i}" for i in range(30))
    texts += [texts[0], texts[1] + " more", "### ### " * 20, None, "", f"{texts[2]} {item}"]
    rows = [(i, t, "en", f"s{i % 3}", len(t or ""), *[f"{c}{i}" for c in NAMES]) for i, t in enumerate(texts)]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint, " + ", ".join(f"`{c}` string" for c in NAMES)
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    out = corpus_pipeline.run(spark, scratch)
    assert out.columns == ["doc_id", "text", "lang", "source", "n_chars", *NAMES, "copies"]
    got = out.collect()
    assert 50 <= len(got) <= 60 and {r.doc_id for r in got} <= set(range(60))
    for r in got:
        assert [r[c] for c in NAMES] == [f"{c}{r.doc_id}" for c in NAMES]
        assert r.text == texts[r.doc_id].rsplit(" ", 1)[0] + " [assign]" and r.n_chars == len(r.text) and r.copies >= 1
