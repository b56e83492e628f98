import re

from vitalscope.llm.quality_rules import judge, passing

SCHEMA = "doc_id bigint, text string, n_words string, kept string"
PROSE = "the cat sat on the mat and looked at a bird that was in the garden for an hour\nthen it went to sleep by the fire"
#: Made up for the test.
TEXTS = [PROSE, None, "", " \t\n", "one", "a b c d e", PROSE + "\n" + PROSE, "x y z w v " * 8, "same " * 40, "a\nb\n a\na\n\n\nb\nc d e f g",
         "é# ß* 漢字 $%& |x| <b> e f g h i j k", " ".join(w + "###" for w in PROSE.split()), "   x a", "p q r s t 1 p q r s t q r s t u 2 q r s t u"]


def brute_force(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    covered = {i + k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(5)}
    failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), sum(x in lines[:i] for i, x in enumerate(lines)), len(covered), failed


def test_measures_equal_a_plain_count(spark):
    docs = spark.createDataFrame([(i, t, "n", "k") for i, t in enumerate(TEXTS)], SCHEMA)
    got = {r.doc_id: r for r in judge(docs).collect()}
    assert {i: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for i, r in got.items()} == {
        i: brute_force(t) for i, t in enumerate(TEXTS)}
    assert [i for i, r in sorted(got.items()) if r.kept] == [0]
    kept = passing(docs)
    assert kept.columns == docs.columns and [tuple(r) for r in kept.collect()] == [(0, PROSE, "n", "k")]


def test_the_rules_need_no_shuffle_and_no_python(spark):
    plan = judge(spark.createDataFrame([], SCHEMA))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan


def test_stop_words_in_any_case_and_only_of_known_languages(spark):
    """Texts made up for the test."""
    russian = "мама мыла раму а папа читал газету пока дети играли во дворе с мячом и собакой возле старого дома у реки " * 2
    russian = " ".join(f"{w}{i // 20 or ''}" for i, w in enumerate(russian.split()))
    docs = spark.createDataFrame([(1, russian, "ru"), (2, russian, "en"), (3, PROSE.upper(), "en"), (4, PROSE.title(), None)],
                                 "doc_id bigint, text string, lang string")
    assert {r.doc_id: r.kept for r in judge(docs).collect()} == {1: True, 2: False, 3: True, 4: True}
    assert {r.doc_id for r in passing(docs).collect()} == {1, 3, 4}
