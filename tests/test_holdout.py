from pyspark.sql import functions as F

from tests.conftest import tables
from vitalscope.plans import holdout


def test_noisy_vitals_known_row_and_counts(spark):
    g = holdout.generate_noisy_vitals(spark, tables("sf0.01"))
    row = g.filter("row_id = 1").first()
    assert (row.Age, row.SystolicBP, row.DiastolicBP, row.BloodGlucose, row.BodyTemp, row.HeartRate,
            row.RiskLevel) == (34, 121, 84, 8.6, 38.5, 79, 1)
    counts = {r[0]: r[1] for r in g.groupBy("RiskLevel").count().collect()}
    assert counts == {0: 5129, 1: 4861, 2: 5010}


def test_holdout_confusion_counts(spark):
    conf = holdout.holdout_confusion(spark, tables("sf0.01"))
    cells = {(r.label, r.prediction): r.n for r in conf.collect()}
    assert [[cells[(a, b)] for b in range(3)] for a in range(3)] == [[850, 95, 81], [65, 826, 81], [64, 69, 869]]


def test_holdout_report_supports(spark):
    rep = {r.row: r for r in holdout.holdout_precision_recall(spark, tables("sf0.01")).collect()}
    assert [rep[n].support for n in ("Low Risk", "Moderate Risk", "High Risk")] == [1026, 972, 1002]
    assert abs(rep["accuracy"].f1 - 2545 / 3000) < 1e-12
    assert rep["accuracy"].precision is None


def test_split_sizes_per_class(spark):
    noisy = holdout.generate_noisy_vitals(spark, tables("sf0.01"))
    from vitalscope.operators.prepare import stratified_split
    s = stratified_split(noisy, "row_id", "RiskLevel")
    got = {(r.RiskLevel, r.split): r["count"] for r in s.groupBy("RiskLevel", "split").count().collect()}
    assert got[(0, "train")] == 3590 and got[(0, "validation")] == 513 and got[(0, "test")] == 1026
    assert got[(1, "train")] == 3403 and got[(1, "validation")] == 486 and got[(1, "test")] == 972
    assert got[(2, "train")] == 3507 and got[(2, "validation")] == 501 and got[(2, "test")] == 1002
    assert s.filter(F.col("split").isNull()).count() == 0
