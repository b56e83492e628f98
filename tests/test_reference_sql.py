"""Every job that has reference SQL returns what the SQL returns, on the
smallest tables and on the odd tables (nulls, repeated rows and keys)."""

import pytest

from tests.conftest import tables
from tests.frames import compare
from vitalscope.plans import curation, field, holdout, history, preparation, profiling, scoring
from vitalscope.streaming import field_metrics
from vitalscope.streaming import scoring as stream_scoring

CASES = [
    (curation.ingest_vitals, curation.INGEST_VITALS_SQL),
    (curation.repair_vitals, curation.REPAIR_VITALS_SQL),
    (curation.quarantine_vitals, curation.QUARANTINE_VITALS_SQL),
    (curation.ingest_vitals_report, curation.INGEST_VITALS_REPORT_SQL),
    (curation.upsert_outcomes, curation.UPSERT_OUTCOMES_SQL),
    (curation.table_shape, curation.TABLE_SHAPE_SQL),
    (curation.decode_labels, curation.DECODE_LABELS_SQL),
    (holdout.generate_noisy_vitals, holdout.GENERATE_NOISY_VITALS_SQL),
    (holdout.generate_vitals_by_class, holdout.GENERATE_BY_CLASS_SQL),
    (holdout.stratified_split_orders, holdout.STRATIFIED_SPLIT_ORDERS_SQL),
    (holdout.class_weights_quality, holdout.CLASS_WEIGHTS_QUALITY_SQL),
    (holdout.holdout_confusion, holdout.HOLDOUT_CONFUSION_SQL),
    (holdout.holdout_precision_recall, holdout.HOLDOUT_PRECISION_RECALL_SQL),
    (preparation.stratified_split, preparation.STRATIFIED_SPLIT_SQL),
    (preparation.split_summary, preparation.SPLIT_SUMMARY_SQL),
    (preparation.class_weights, preparation.CLASS_WEIGHTS_SQL),
    (preparation.fit_scaler, preparation.FIT_SCALER_SQL),
    (preparation.apply_scaler, preparation.APPLY_SCALER_SQL),
    (preparation.assemble_features, preparation.ASSEMBLE_FEATURES_SQL),
    (preparation.binarize_labels, preparation.BINARIZE_LABELS_SQL),
    (preparation.shuffle_rows, preparation.SHUFFLE_ROWS_SQL),
    (preparation.head_rows, preparation.HEAD_ROWS_SQL),
    (preparation.permute_column, preparation.PERMUTE_COLUMN_SQL),
    (profiling.describe_features, profiling.DESCRIBE_FEATURES_SQL),
    (profiling.box_stats_by_class, profiling.BOX_STATS_BY_CLASS_SQL),
    (profiling.density_by_class, profiling.DENSITY_BY_CLASS_SQL),
    (profiling.correlation_matrix, profiling.CORRELATION_MATRIX_SQL),
    (profiling.class_counts, profiling.CLASS_COUNTS_SQL),
    (profiling.class_counts_by_facility, profiling.CLASS_COUNTS_BY_FACILITY_SQL),
    (profiling.risk_mix_by_district_month, profiling.RISK_MIX_BY_DISTRICT_MONTH_SQL),
    (field.field_scored, field.FIELD_SCORED_SQL),
    (field.predict_class, field.PREDICT_CLASS_SQL),
    (field.evaluate, field.EVALUATE_SQL),
    (field.grade_accuracy, field.GRADE_ACCURACY_SQL),
    (field.confusion_matrix, field.CONFUSION_MATRIX_SQL),
    (field.confusion_normalized, field.CONFUSION_NORMALIZED_SQL),
    (field.classification_report, field.CLASSIFICATION_REPORT_SQL),
    (field.roc_curve, field.ROC_CURVE_SQL),
    (field.roc_auc, field.ROC_AUC_SQL),
    (field.confidence_histogram, field.CONFIDENCE_HISTOGRAM_SQL),
    (field.filter_outcomes, field.FILTER_OUTCOMES_SQL),
    (field.melt_probabilities, field.MELT_PROBABILITIES_SQL),
    (field.probability_by_class, field.PROBABILITY_BY_CLASS_SQL),
    (field.prediction_agreement, field.PREDICTION_AGREEMENT_SQL),
    (field.field_accuracy_by_facility, field.FIELD_ACCURACY_BY_FACILITY_SQL),
    (field.field_monitoring, field.FIELD_MONITORING_SQL),
    (field.calibration_by_confidence, field.CALIBRATION_BY_CONFIDENCE_SQL),
    (field.latency_by_app_version, field.LATENCY_BY_APP_VERSION_SQL),
    (field.field_training_rows, field.FIELD_TRAINING_ROWS_SQL),
    (field.missed_high_risk_followup, field.MISSED_HIGH_RISK_FOLLOWUP_SQL),
    (field_metrics.field_metrics_stream, field.CONFUSION_MATRIX_SQL),
    (history.history_summary, history.HISTORY_SUMMARY_SQL),
    (history.early_stop_replay, history.EARLY_STOP_REPLAY_SQL),
    (scoring.invalid_requests, scoring.INVALID_REQUESTS_SQL),
    (scoring.predict_proba, scoring.PREDICT_PROBA_SQL),
    (scoring.score_quantized, scoring.SCORE_QUANTIZED_SQL),
    (scoring.quantized_agreement, scoring.QUANTIZED_AGREEMENT_SQL),
    (scoring.patient_current_risk, scoring.PATIENT_CURRENT_RISK_SQL),
    (scoring.score_requests_batch, scoring.SCORE_REQUESTS_BATCH_SQL),
    (stream_scoring.score_requests_stream, scoring.SCORE_REQUESTS_STREAM_SQL),
    (scoring.request_feature_drift, scoring.REQUEST_FEATURE_DRIFT_SQL),
    (scoring.facility_request_drift, scoring.FACILITY_REQUEST_DRIFT_SQL),
    (scoring.score_demo_records, scoring.SCORE_DEMO_RECORDS_SQL),
    (scoring.permutation_importance, scoring.PERMUTATION_IMPORTANCE_SQL),
    (scoring.rank_importance, scoring.RANK_IMPORTANCE_SQL),
    (scoring.diagnose_model, scoring.DIAGNOSE_MODEL_SQL),
    (scoring.explain_requests, scoring.EXPLAIN_REQUESTS_SQL),
    (scoring.verify_phone_scores, scoring.VERIFY_PHONE_SCORES_SQL),
]


# The stateless stream scores each row's own payload, and in the odd tables retries
# bring another one; tests/test_streams.py covers them.
RUNS = [(job, sql, size) for job, sql in CASES for size in ("sf0.001", "odd")
        if (job, size) != (stream_scoring.score_requests_stream, "odd")]


@pytest.mark.parametrize("job,sql,size", RUNS, ids=[f"{job.__name__}-{size}" for job, _, size in RUNS])
def test_job_equals_reference_sql(spark, job, sql, size):
    assert compare(job(spark, tables(size)), tables(size), sql, rel=1e-6, abs_tol=1e-9) == []
