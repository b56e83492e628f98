"""Golden cases for the evaluation operators on tiny hand-made tables."""

import math

import pytest

from vitalscope.operators import evaluate as ev
from vitalscope.operators.profile import class_weights

NAMES = {0: "Low Risk", 1: "Moderate Risk", 2: "High Risk"}
SMALL = [
    (0, 0, [0.8, 0.1, 0.1]), (1, 0, [0.4, 0.4, 0.2]), (2, 0, [0.2, 0.5, 0.3]),
    (3, 1, [0.1, 0.7, 0.2]), (4, 1, [0.4, 0.4, 0.2]), (5, 1, [0.2, 0.6, 0.2]),
    (6, 2, [0.1, 0.2, 0.7]), (7, 2, [0.2, 0.5, 0.3]),
]


@pytest.fixture()
def scored(spark):
    df = spark.createDataFrame([("m", r, l, p) for r, l, p in SMALL],
                               "model_version string, row_id bigint, label int, probability array<double>")
    return ev.add_prediction(df)


def test_predictions_break_ties_to_lowest_index(scored):
    preds = {r.row_id: r.prediction for r in scored.collect()}
    assert preds == {0: 0, 1: 0, 2: 1, 3: 1, 4: 0, 5: 1, 6: 2, 7: 1}


def test_confusion_and_accuracy(scored):
    conf = {(r.label, r.prediction): r.n for r in ev.confusion_matrix(scored, ["model_version"]).collect()}
    assert [[conf[(a, b)] for b in range(3)] for a in range(3)] == [[2, 1, 0], [1, 2, 0], [0, 1, 1]]
    m = ev.evaluate(scored, ["model_version"]).first()
    assert m.accuracy == 0.625
    assert abs(m.cross_entropy - 0.761664) < 1e-6


def test_classification_report(scored):
    conf = ev.confusion_matrix(scored, ["model_version"])
    rep = {r.row: r for r in ev.classification_report(conf, ["model_version"], NAMES).collect()}
    expect = {"Low Risk": (0.666667, 0.666667, 0.666667, 3), "Moderate Risk": (0.5, 0.666667, 0.571429, 3),
              "High Risk": (1.0, 0.5, 0.666667, 2), "macro avg": (0.722222, 0.611111, 0.634921, 8),
              "weighted avg": (0.6875, 0.625, 0.630952, 8)}
    for name, (p, r, f, s) in expect.items():
        got = rep[name]
        assert abs(got.precision - p) < 1e-6 and abs(got.recall - r) < 1e-6 and abs(got.f1 - f) < 1e-6
        assert got.support == s


def test_auc_with_ties(scored):
    auc = {r["class"]: r.auc for r in ev.roc_auc(scored, ["model_version"]).collect()}
    assert abs(auc[0] - 0.833333) < 1e-6 and abs(auc[1] - 0.833333) < 1e-6 and abs(auc[2] - 0.958333) < 1e-6


def test_auc_matches_trapezoid_of_curve(scored):
    curve = ev.roc_curve(scored, ["model_version"], drop_intermediate=False).collect()
    auc = {r["class"]: r.auc for r in ev.roc_auc(scored, ["model_version"]).collect()}
    for k in range(3):
        pts = sorted((r.point_index, r.fpr, r.tpr) for r in curve if r["class"] == k)
        area = sum((b[1] - a[1]) * (a[2] + b[2]) / 2 for a, b in zip(pts, pts[1:]))
        assert abs(area - auc[k]) < 1e-12


def test_roc_drops_collinear_point(scored):
    full = ev.roc_curve(scored, ["model_version"], drop_intermediate=False)
    thin = ev.roc_curve(scored, ["model_version"])
    f1 = {r.threshold for r in full.collect() if r["class"] == 1}
    t1 = {r.threshold for r in thin.collect() if r["class"] == 1}
    assert 0.2 in f1 and 0.2 not in t1
    assert [r.point_index for r in sorted(thin.collect(), key=lambda r: (r["class"], r.point_index))
            if r["class"] == 1] == list(range(len(t1)))


def test_balanced_weights(scored):
    w = {r.label: r.weight for r in class_weights(scored, "label").collect()}
    assert abs(w[0] - 0.888889) < 1e-6 and abs(w[1] - 0.888889) < 1e-6 and abs(w[2] - 1.333333) < 1e-6


def test_histogram_constant_group_and_empty_group(spark):
    df = spark.createDataFrame([("m", 0, [1.0, 0.0, 0.0]), ("m", 0, [1.0, 0.0, 0.0])],
                               "model_version string, label int, probability array<double>")
    h = ev.confidence_histogram(ev.add_prediction(df), ["model_version"]).collect()
    right = sorted((r.bin, r.n, r.bin_start, r.bin_end) for r in h if r.correct)
    assert len(right) == 30 and right[15][1] == 2 and sum(r[1] for r in right) == 2
    assert abs(right[0][2] - 0.5) < 1e-12 and abs(right[-1][3] - 1.5) < 1e-12
    wrong = sorted((r.bin, r.n, r.bin_start, r.bin_end) for r in h if not r.correct)
    assert len(wrong) == 30 and all(r[1] == 0 for r in wrong)
    assert wrong[0][2] == 0.0 and abs(wrong[-1][3] - 1.0) < 1e-12


def test_histogram_maximum_in_last_bin(spark):
    rows = [("m", 0, [c, 1 - c, 0.0]) for c in (0.5, 0.6, 0.9)]
    df = spark.createDataFrame(rows, "model_version string, label int, probability array<double>")
    h = {r.bin: r.n for r in ev.confidence_histogram(ev.add_prediction(df), ["model_version"]).collect()
         if r.correct}
    assert h[29] == 1 and h[0] == 1 and sum(h.values()) == 3


def test_never_predicted_class_gets_zero_precision(spark):
    df = spark.createDataFrame([("m", 0, [0.9, 0.05, 0.05]), ("m", 2, [0.1, 0.1, 0.8]),
                                ("m", 1, [0.6, 0.2, 0.2])],
                               "model_version string, label int, probability array<double>")
    conf = ev.confusion_matrix(ev.add_prediction(df), ["model_version"])
    rep = {r.row: r for r in ev.classification_report(conf, ["model_version"], NAMES).collect()}
    assert rep["Moderate Risk"].precision == 0.0 and rep["Moderate Risk"].f1 == 0.0


def test_auc_null_without_negatives(spark):
    df = spark.createDataFrame([("m", 0, [0.9, 0.05, 0.05]), ("m", 0, [0.6, 0.3, 0.1])],
                               "model_version string, label int, probability array<double>")
    auc = {r["class"]: (r.n_pos, r.n_neg, r.auc) for r in ev.roc_auc(ev.add_prediction(df), ["model_version"]).collect()}
    assert auc[0] == (2, 0, None) and auc[1] == (0, 2, None)


def test_approx_auc_close_to_exact(spark):
    import random
    rnd = random.Random(3)
    rows = []
    for i in range(3000):
        label = rnd.randrange(3)
        raw = [rnd.random() + (0.8 if k == label else 0) for k in range(3)]
        tot = sum(raw)
        rows.append(("m", label, [round(x / tot, 6) for x in raw]))
    df = ev.add_prediction(spark.createDataFrame(rows, "model_version string, label int, probability array<double>"))
    exact = {r["class"]: r.auc for r in ev.roc_auc(df, ["model_version"]).collect()}
    approx = {r["class"]: r.auc for r in ev.approx_roc_auc(df, ["model_version"]).collect()}
    for k in range(3):
        assert abs(exact[k] - approx[k]) <= 0.005
        assert not math.isnan(approx[k])


def test_roc_equals_a_plain_walk(spark):
    """Curves that cross range edges keep their sums, neighbours and numbers."""
    import random
    rnd = random.Random(7)
    rows = []
    for i in range(2000):
        label = rnd.randrange(3)
        raw = [rnd.random() + (0.5 if k == label else 0) for k in range(3)]
        tot = sum(raw)
        rows.append(("m", label, [round(x / tot, 2 + i % 3) for x in raw]))
    df = ev.add_prediction(spark.createDataFrame(rows, "model_version string, label int, probability array<double>"))
    curve = {(r["class"], r.point_index): (r.threshold, r.fpr, r.tpr) for r in ev.roc_curve(df, ["model_version"]).collect()}
    auc = {r["class"]: r.auc for r in ev.roc_auc(df, ["model_version"]).collect()}
    for k in range(3):
        pos, neg = (sum((label == k) is hit for _, label, _ in rows) for hit in (True, False))
        points, tp, fp, area = [], 0, 0, 0.0
        for t in sorted({p[k] for *_, p in rows}, reverse=True):
            a = sum(p[k] == t and label == k for _, label, p in rows)
            b = sum(p[k] == t and label != k for _, label, p in rows)
            area += b * (2 * tp + a)
            tp, fp = tp + a, fp + b
            points.append((t, fp, tp))
        kept = [x for i, x in enumerate(points) if i in (0, len(points) - 1) or any(
            points[i + 1][j] - x[j] != x[j] - points[i - 1][j] for j in (1, 2))]
        wanted = [(math.inf, 0.0, 0.0)] + [(t, b / neg, a / pos) for t, b, a in kept]
        assert len(wanted) > 200 and [curve.get((k, i)) for i in range(len(wanted) + 1)] == wanted + [None]
        assert abs(auc[k] - area / (2 * pos * neg)) < 1e-12


def test_approx_auc_tells_scores_near_zero_and_one_apart(spark):
    rows = [("m", 0, [1e-5, 0.5, 0.5]), ("m", 1, [1e-7, 1 - 1e-9, 0.5]), ("m", 2, [0.0, 1 - 1e-6, 0.5])]
    df = spark.createDataFrame(rows, "model_version string, label int, probability array<double>")
    auc = {r["class"]: r.auc for r in ev.approx_roc_auc(df, ["model_version"]).collect()}
    assert auc == {0: 1.0, 1: 1.0, 2: 0.5}
