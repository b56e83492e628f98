import random
from collections import Counter

from vitalscope.llm import repeated_passages

SCHEMA = "doc_id bigint, text string, page bigint, starts string"


def brute_force(texts):
    docs = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(d[i:i + 35]) for d in docs for i in range(len(d) - 34))
    for d in docs:
        gone = set()
        for i in range(len(d) - 34):
            if seen[tuple(d[i:i + 35])] > 1:
                gone.update(range(i, i + 35))
        yield len(d), len(gone), b" ".join(w for i, w in enumerate(d) if i not in gone).decode()


def made_up_texts():
    """Texts made up for the test that share passages of 30 to 80 words at any offset."""
    rng = random.Random(11)

    def words(n):
        return [f"w{rng.randrange(10 ** 6)}" for _ in range(n)]

    shared = [words(n) for n in (30, 34, 35, 36, 50, 80)]
    texts = [" ".join(words(rng.randrange(30)) + rng.choice(shared) + words(rng.randrange(30)) + rng.choice(shared)[3:]) for _ in range(40)]
    texts += [" ".join(words(200)), "same " * 90, "a b " * 17 + "a", "a b " * 18, None, "", "one", " \n ", "é x"]
    return texts


def test_removed_words_equal_counting_every_window(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "BUCKET_BYTES", 5000)
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], SCHEMA).repartition(5)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in repeated_passages.without_repeats(docs).collect()}
    assert got == dict(enumerate(brute_force(texts)))


def test_repeated_rows_and_missing_ids(spark):
    text = " ".join(f"w{i}" for i in range(40))
    rows = [(1, text, 1, "x"), (1, text, 1, "x"), (None, "b " + text, None, None), (None, None, None, None)]
    got = [tuple(r) for r in repeated_passages.without_repeats(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert sorted(got, key=str) == sorted([(1, 40, 40, ""), (1, 40, 40, ""), (None, 41, 40, "b"), (None, 0, 0, "")], key=str)
    assert repeated_passages.without_repeats(spark.createDataFrame([], SCHEMA)).count() == 0


def test_copies_under_other_ids_in_pages_of_their_own(spark):
    """Partitions that hold equal texts in equal order, as many or as few as one."""
    text = " ".join(f"w{i}" for i in range(40))
    for copies, partitions in ((2, 2), (48, 6)):
        rows = spark.sparkContext.parallelize([(i, text, 1, "x") for i in range(copies)], partitions)
        got = [tuple(r) for r in repeated_passages.without_repeats(spark.createDataFrame(rows, SCHEMA)).collect()]
        assert sorted(got) == [(i, 40, 40, "") for i in range(copies)]
