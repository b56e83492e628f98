"""Scoring jobs with the stored networks."""

import math

from pyspark.sql import functions as F

from tests.conftest import tables
from vitalscope.plans import preparation, scoring
from vitalscope.sources import model_store as store
from vitalscope.sources.tables import VITALS, read_table


def test_demo_records_get_their_expected_classes(spark):
    rows = scoring.score_demo_records(spark, tables("sf0.001")).collect()
    assert len(rows) == 6
    for r in rows:
        assert r.prediction == {"A": 0, "B": 1, "C": 2}[r.record]
        assert abs(sum(r.probability) - 1) < 1e-12
        assert abs(r.confidence_pct - 100 * max(r.probability)) < 1e-9


def test_model_roundtrip_is_bit_identical(spark):
    back = scoring.model_roundtrip(spark, tables("sf0.001"))
    orig = read_table(spark, tables("sf0.001"), "model_weights").filter(F.col("model_version") == "mh-2026.07")
    assert back.count() == 931
    assert back.exceptAll(orig).count() == 0 and orig.exceptAll(back).count() == 0


def test_scaler_json_roundtrip(spark):
    doc = preparation.scaler_json(spark, tables("sf0.001")).first()
    fitted = sorted(preparation.fit_scaler(spark, tables("sf0.001")).collect(), key=lambda r: r.position)
    assert doc.feature_names == VITALS
    assert doc.mean == [r.mean for r in fitted] and doc.scale == [r.scale for r in fitted]
    assert doc.note == store.SCALER_NOTE


def test_request_validation_reasons(spark):
    bad = {r.request_id: (r.reason, r.n_items) for r in scoring.invalid_requests(spark, tables("sf0.001")).collect()}
    scored = scoring.score_requests_batch(spark, tables("sf0.001"))
    assert scored.count() == read_table(spark, tables("sf0.001"), "score_requests").select("request_id").distinct().count()
    for r in scored.collect():
        if r.request_id in bad:
            assert r.probability is None and r.prediction is None and r.class_name is None
        else:
            assert abs(sum(r.probability) - 1) < 1e-9 and r.prediction == r.probability.index(max(r.probability))
    for reason, n in bad.values():
        assert (reason == "missing") == (n is None)
        if reason == "wrong_length":
            assert n != 6


def test_quantized_scores_stay_close(spark):
    agree = {r.model_version: r for r in scoring.quantized_agreement(spark, tables("sf0.001")).collect()}
    assert set(agree) == {"mh-2026.03", "mh-2026.07"}
    for r in agree.values():
        assert r.n_mismatch <= 0.05 * r.n_rows and r.max_abs_diff < 0.1


def test_patient_current_risk_one_row_per_patient(spark):
    risk = scoring.patient_current_risk(spark, tables("sf0.001"))
    assert risk.count() == risk.select("patient_id").distinct().count()
    r = risk.first()
    assert 0 <= r.prediction <= 2 and 0 < r.confidence_pct <= 100 and not math.isnan(r.confidence_pct)
