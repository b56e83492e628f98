import random

from vitalscope.llm.grades import fit, graded

SCHEMA = "doc_id bigint, text string, grade string, kept string"


def test_held_out_grades(spark):
    """Texts made up for the test: insults are grade 0, symbols 1, plain words 2."""
    rng = random.Random(1)
    rows, grades = [], {}
    for i in range(1800):
        words = [f"w{int(rng.paretovariate(0.6)) % 3000}" for _ in range(rng.randrange(20, 200))]
        grades[i] = rng.choice([0, 1, 2, 2])
        if grades[i] == 0:
            for _ in range(3):
                words[rng.randrange(len(words))] = rng.choice(["meanword", "rudeword", "badword"])
        if grades[i] == 1:
            words = [w + rng.choice(["###", "$$$"]) for w in words]
        rows.append((i, " ".join(words), "g", "k"))
    docs = spark.createDataFrame([*rows, (5000, None, None, None), (5001, "", None, None)], SCHEMA)
    model = fit(docs, spark.createDataFrame([(i, g) for i, g in grades.items() if i % 4] + [(3, None), (None, 1)], "doc_id bigint, grade int"))
    assert list(model.thresholds) == sorted(model.thresholds)
    got = {r.doc_id: r for r in graded(docs, model).collect()}
    held = [i for i in grades if i % 4 == 0]
    assert len(got) == len(rows) + 2 and all(0 <= r.expected_grade <= 2 for r in got.values())
    assert sum(got[i].kept == (grades[i] == 2) for i in held) >= 0.95 * len(held)
    mean = [sum(got[i].expected_grade for i in held if grades[i] == g) / sum(grades[i] == g for i in held) for g in range(3)]
    assert mean == sorted(mean)


def test_no_labels_and_no_documents(spark):
    docs = spark.createDataFrame([(1, "a b", None, None)], SCHEMA)
    model = fit(docs, spark.createDataFrame([], "doc_id bigint, grade int"))
    assert graded(docs, model).count() == 1 and graded(docs.limit(0), model).count() == 0
