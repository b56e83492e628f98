"""Field evaluation: phone predictions matched with confirmed outcomes.

The scored table is built once per job from two growing tables: predictions
(copies dropped, one per request and model version) and the current outcome
of each request.  Both reduce to one row per key by partial aggregation
before they meet in a shuffle join on ``request_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalscope.plans import reference_sql as rs
from vitalscope.functions.arrays import argmax
from vitalscope.operators import curate
from vitalscope.operators import evaluate as ev
from vitalscope.operators.profile import box_stats
from vitalscope.operators.score import request_problem, unpack_request
from vitalscope.plans.common import earliest_requests, risk_names
from vitalscope.sources.storage import output_path, saved, write_table
from vitalscope.sources.tables import LABEL, VITALS, read_table

GROUP = ["model_version"]
L2 = 1e-3
VERSION_A, VERSION_B = "mh-2026.03", "mh-2026.07"


def predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct logged predictions with a probability vector."""
    preds = read_table(spark, tables_dir, "app_predictions").select(
        "request_id", "model_version", "probability", "logged_at").filter(F.col("probability").isNotNull())
    # Rows equal in (request_id, model_version) are copies; the earliest
    # logged one is kept, which is deterministic even if copies differ.
    return preds.groupBy("request_id", "model_version").agg(
        F.min_by("probability", "logged_at").alias("probability"))


def predict_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most probable class and its probability per logged prediction."""
    p = F.col("probability")
    return predictions(spark, tables_dir).select(
        "request_id", "model_version", argmax(p).alias("prediction"), F.array_max(p).alias("confidence"))


def scored_from(preds: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Join predictions with the current confirmed class of their request."""
    # Only the confirmed class is needed: keep the aggregated struct narrow so
    # the scan reads four columns.
    keyed = outcomes.filter(F.col("request_id").isNotNull())
    cur = curate.current_by(keyed, "request_id", ["recorded_at", "outcome_id"], keep=["RiskLevel"]) \
        .filter(curate.label_valid()).select("request_id", F.col("RiskLevel").alias("label"))
    p = F.col("probability")
    return preds.join(cur, "request_id").select(
        "request_id", "model_version", "label", "probability",
        argmax(p).alias("prediction"), F.array_max(p).alias("confidence"))


def field_scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored table of field evaluation: one row per request and version."""
    return scored_from(predictions(spark, tables_dir), read_table(spark, tables_dir, "outcomes"))


def l2_penalties(spark: SparkSession, tables_dir: str, layers=(0, 2), factor: float = L2) -> DataFrame:
    w = read_table(spark, tables_dir, "model_weights")
    return (w.filter((F.col("tensor") == "kernel") & F.col("layer").isin(*layers))
            .groupBy("model_version").agg((F.lit(factor) * F.sum(F.col("value") * F.col("value")))
                                          .alias("l2_penalty")))


def evaluate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy and mean cross-entropy plus L2 penalty per model version."""
    m = ev.evaluate(field_scored(spark, tables_dir), GROUP)
    pen = l2_penalties(spark, tables_dir)
    return m.join(pen, GROUP, "left").select(
        "model_version", F.col("n_rows").cast("bigint"), "accuracy", "cross_entropy",
        F.coalesce("l2_penalty", F.lit(0.0)).alias("l2_penalty"),
        (F.col("cross_entropy") + F.coalesce("l2_penalty", F.lit(0.0))).alias("loss"))


def grade_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """GOOD / FAIR / POOR grade of each version's field accuracy."""
    acc = field_scored(spark, tables_dir).groupBy("model_version").agg(
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"))
    return acc.withColumn("grade", ev.grade(F.col("accuracy")))


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nine cells per version, zeros included."""
    return ev.confusion_matrix(field_scored(spark, tables_dir), GROUP)


def confusion_normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion cells over their true-class row totals."""
    return ev.confusion_normalized(confusion_matrix(spark, tables_dir), GROUP)


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class precision, recall, F1, support and the average rows."""
    rep = ev.classification_report(confusion_matrix(spark, tables_dir), GROUP,
                                   risk_names(spark, tables_dir))
    return rep.orderBy("model_version", "_o").drop("_o")


def roc_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-against-the-rest ROC points per version and class."""
    return ev.roc_curve(field_scored(spark, tables_dir), GROUP)


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact one-against-the-rest AUC per version and class."""
    return ev.roc_auc(field_scored(spark, tables_dir), GROUP)


def approx_roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AUC from bounded score histograms, for very large scored tables."""
    return ev.approx_roc_auc(field_scored(spark, tables_dir), GROUP)


def confidence_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """30-bin confidence histograms of right and of wrong predictions."""
    return ev.confidence_histogram(field_scored(spark, tables_dir), GROUP)


def filter_outcomes(spark: SparkSession, tables_dir: str, keep: str = "wrong",
                    label: int | None = None) -> DataFrame:
    """Field predictions flagged right or wrong, keeping the requested kind."""
    s = field_scored(spark, tables_dir).withColumn("correct", F.col("prediction") == F.col("label"))
    if keep == "wrong":
        s = s.filter(~F.col("correct"))
    elif keep == "right":
        s = s.filter(F.col("correct"))
    elif keep != "all":
        raise ValueError("keep must be wrong, right or all")
    if label is not None:
        s = s.filter(F.col("label") == label)
    return s.select("request_id", "model_version", "label", "prediction", "confidence", "correct")


def melt_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per prediction and scored class."""
    return ev.melt_probabilities(field_scored(spark, tables_dir), ["request_id", "model_version"]) \
        .select("request_id", "model_version", "label", "scored_class", "probability")


def probability_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box statistics of probability per version, true class and scored class."""
    scored = saved(field_scored(spark, tables_dir).select("model_version", "label", "probability"), "field-scores")
    melted = ev.melt_probabilities(scored, GROUP).withColumnRenamed("probability", "value")
    return box_stats(melted, ["model_version", "label", "scored_class"], exact=True)


def prediction_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mismatching predicted classes of two versions on requests both scored."""
    pc = predict_class(spark, tables_dir)
    a = pc.filter(F.col("model_version") == VERSION_A).select("request_id", F.col("prediction").alias("pa"))
    b = pc.filter(F.col("model_version") == VERSION_B).select("request_id", F.col("prediction").alias("pb"))
    agg = a.join(b, "request_id").agg(F.count(F.lit(1)).alias("n_requests"),
                                      F.count_if(F.col("pa") != F.col("pb")).alias("n_mismatch"))
    return agg.select(F.lit(VERSION_A).alias("version_a"), F.lit(VERSION_B).alias("version_b"),
                      F.col("n_requests").cast("bigint"), F.col("n_mismatch").cast("bigint"),
                      F.try_divide(F.col("n_mismatch").cast("double"), F.col("n_requests")).alias("mismatch_share"))


def request_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request: its facility and earliest arrival."""
    return read_table(spark, tables_dir, "score_requests").groupBy("request_id").agg(
        F.min_by("facility_id", "received_at").alias("facility_id"), F.min("received_at").alias("received_at"))


def _field_rates(df: DataFrame, group: list[str]) -> DataFrame:
    right = (F.col("prediction") == F.col("label")).cast("double")
    high = F.col("label") == 2
    return df.groupBy(*group).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_scored"), F.avg(right).alias("accuracy"),
        F.try_divide(F.count_if(high & (F.col("prediction") == 2)).cast("double"),
                     F.count_if(high)).alias("recall_high"),
        F.avg("confidence").alias("mean_confidence"))


def field_accuracy_by_facility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Field accuracy and high-risk recall per version and facility."""
    s = field_scored(spark, tables_dir).join(request_facts(spark, tables_dir).select(
        "request_id", "facility_id"), "request_id", "left")
    rates = _field_rates(s, ["model_version", "facility_id"]).drop("mean_confidence")
    fac = read_table(spark, tables_dir, "facilities").select("facility_id", "facility_name")
    return rates.join(fac, "facility_id", "left").select(
        "model_version", "facility_id", "facility_name", "n_scored", "accuracy", "recall_high")


def field_monitoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly field accuracy per version, graded; also written as a table."""
    s = field_scored(spark, tables_dir).join(request_facts(spark, tables_dir).select(
        "request_id", "received_at"), "request_id", "left")
    s = s.withColumn("month", F.trunc(F.to_date("received_at"), "month"))
    out = _field_rates(s, ["model_version", "month"]).withColumn("grade", ev.grade(F.col("accuracy")))
    out = out.select("model_version", "month", "n_scored", "accuracy", "recall_high", "mean_confidence", "grade")
    path = output_path(spark, tables_dir, "field_monitoring")
    write_table(out, path)
    return spark.read.parquet(path)


def calibration_by_confidence(spark: SparkSession, tables_dir: str, bins: int = 10) -> DataFrame:
    """Reliability of phone probabilities: per model version and equal
    confidence bin on [0, 1], rows, mean confidence, accuracy and their gap,
    with the version's expected calibration error (row-weighted mean of
    |accuracy - confidence| over bins).  Empty bins are kept with n 0."""
    s = field_scored(spark, tables_dir)
    b = F.least(F.floor(F.col("confidence") * bins), F.lit(bins - 1)).cast("int")
    per = s.groupBy("model_version", b.alias("bin")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("confidence").alias("mean_confidence"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"))
    grid = s.select("model_version").distinct().withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
    out = grid.join(per, ["model_version", "bin"], "left").select(
        "model_version", F.col("bin").cast("int"), (F.col("bin") / F.lit(float(bins))).alias("bin_start"),
        ((F.col("bin") + 1) / F.lit(float(bins))).alias("bin_end"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "mean_confidence", "accuracy",
        (F.col("accuracy") - F.col("mean_confidence")).alias("gap"))
    w = Window.partitionBy("model_version")  # over the version's bins only
    return out.withColumn("ece", F.sum(F.col("n") * F.abs(F.coalesce("gap", F.lit(0.0)))).over(w)
                          / F.sum("n").over(w))


def latency_by_app_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phone scoring latency per app version and model version: rows with a
    latency, mean and exact median, 90th and 99th percentiles (linear
    interpolation).  The app version is that of the request's earliest
    arrival; each prediction counts once (its earliest logged copy)."""
    preds = read_table(spark, tables_dir, "app_predictions").groupBy("request_id", "model_version").agg(
        F.min_by("latency_ms", "logged_at").alias("latency_ms"))
    apps = read_table(spark, tables_dir, "score_requests").groupBy("request_id").agg(
        F.min_by("app_version", "received_at").alias("app_version"))
    j = preds.join(apps, "request_id").filter(F.col("latency_ms").isNotNull())
    q = F.percentile(F.col("latency_ms").cast("double"), [0.5, 0.9, 0.99])
    return j.groupBy("app_version", "model_version").agg(
        F.count(F.lit(1)).alias("n"), F.avg("latency_ms").alias("mean_ms"), q.alias("_q")).select(
        "app_version", "model_version", F.col("n").cast("bigint"), "mean_ms",
        F.get("_q", 0).alias("p50_ms"), F.get("_q", 1).alias("p90_ms"), F.get("_q", 2).alias("p99_ms"))


def confirmed_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``request_id``, ``recorded_at`` and ``RiskLevel`` of each request's
    current outcome, where it names a class."""
    outcomes = read_table(spark, tables_dir, "outcomes").filter(F.col("request_id").isNotNull())
    return curate.current_by(outcomes, "request_id", ["recorded_at", "outcome_id"],
                             keep=["recorded_at", LABEL]).filter(curate.label_valid())


def field_training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """App requests with a confirmed class as labelled rows for training."""
    requests = earliest_requests(spark, tables_dir, ["patient_id", "facility_id", "vitals"])
    usable = unpack_request(requests.filter(request_problem(F.col("vitals")).isNull()))
    return usable.join(confirmed_classes(spark, tables_dir), "request_id").select(
        "request_id", "patient_id", "facility_id", "received_at", *VITALS, LABEL,
        F.col("recorded_at").alias("confirmed_at"))


def missed_high_risk_followup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confirmed high-risk requests that the app classed lower, with the
    patient's next clinic reading, so that missed patients can be called back.

    Requests and readings of a patient are put in one order, latest first, and
    a running window carries the nearest later reading: linear in the rows,
    where a join on the patient would pair every request with every reading."""
    missed = field_scored(spark, tables_dir).where("label = 2 and prediction < 2").select(
        "request_id", "model_version", "prediction", F.get("probability", 2).alias("probability_high"))
    missed = missed.join(earliest_requests(spark, tables_dir, ["patient_id", "facility_id"]), "request_id", "left")
    readings = curate.current_vitals(read_table(spark, tables_dir, "vitals").select(
        "record_id", "patient_id", "measured_at", "ingested_at")).where("patient_id is not null and measured_at is not null")
    events = missed.withColumn("at", F.col("received_at")).unionByName(readings.select(
        "patient_id", F.col("measured_at").alias("at"), F.struct("record_id", "measured_at").alias("reading")),
        allowMissingColumns=True)
    # Anonymous requests get a partition each: none has a next reading.
    alone = F.when(F.col("patient_id").isNull() | F.col("at").isNull(), F.col("request_id"))
    order = Window.partitionBy("patient_id", alone).orderBy(
        F.desc("at"), F.col("reading").isNotNull(), F.desc("reading.record_id"))
    later = F.last("reading", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return events.withColumn("_next", later).where("model_version is not null").select(
        "request_id", "model_version", "patient_id", "facility_id", "received_at", "prediction", "probability_high",
        F.col("_next.record_id").alias("next_record_id"), F.col("_next.measured_at").alias("next_measured_at"))


# --- reference SQL (DuckDB) ------------------------------------------------------

_F = rs.FIELD_SCORED_CTES

FIELD_SCORED_SQL = f"WITH {_F} SELECT * FROM scored"

PREDICT_CLASS_SQL = """
SELECT request_id, model_version, (list_position(p, list_max(p)) - 1)::INTEGER AS prediction, list_max(p) AS confidence
FROM (SELECT request_id, model_version, arg_min(probability, logged_at) AS p FROM app_predictions
      WHERE probability IS NOT NULL GROUP BY 1, 2)
"""

EVALUATE_SQL = f"""
WITH {_F},
m AS (SELECT model_version, count(*)::BIGINT AS n_rows, avg((prediction = label)::INTEGER::DOUBLE) AS accuracy,
             avg(-ln(least(greatest(probability[label + 1], 1e-7), 1 - 1e-7))) AS cross_entropy
      FROM scored GROUP BY 1),
pen AS (SELECT model_version, 0.001 * sum(value * value) AS l2_penalty FROM model_weights
        WHERE tensor = 'kernel' AND layer IN (0, 2) GROUP BY 1)
SELECT m.model_version, n_rows, accuracy, cross_entropy, coalesce(l2_penalty, 0) AS l2_penalty,
       cross_entropy + coalesce(l2_penalty, 0) AS loss
FROM m LEFT JOIN pen USING (model_version)
"""

GRADE_ACCURACY_SQL = f"""
WITH {_F}, a AS (SELECT model_version, avg((prediction = label)::INTEGER::DOUBLE) AS accuracy FROM scored GROUP BY 1)
SELECT model_version, accuracy,
       CASE WHEN accuracy >= 0.85 THEN 'GOOD' WHEN accuracy >= 0.75 THEN 'FAIR' ELSE 'POOR' END AS grade FROM a
"""

_CONF = f"{_F}, {rs.confusion_sql('scored', ['model_version'])}"

CONFUSION_MATRIX_SQL = f"WITH {_CONF} SELECT model_version, label, prediction, n FROM conf"

CONFUSION_NORMALIZED_SQL = f"""
WITH {_CONF}
SELECT model_version, label, prediction, n / nullif(sum(n) OVER (PARTITION BY model_version, label), 0) AS share
FROM conf
"""

CLASSIFICATION_REPORT_SQL = f"WITH {_CONF} {rs.report_sql(['model_version'])}"

_OVR = f"""{_F},
m AS (SELECT model_version, label, unnest(range(3)) AS class, unnest(probability) AS score FROM scored),
c AS (SELECT model_version, class::INTEGER AS class, score, count(*) FILTER (WHERE label = class) AS pos,
             count(*) FILTER (WHERE label <> class) AS neg FROM m GROUP BY ALL),
run AS (SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
               row_number() OVER w - 1 AS idx
        FROM c WINDOW w AS (PARTITION BY model_version, class ORDER BY score DESC ROWS UNBOUNDED PRECEDING))
"""

ROC_AUC_SQL = f"""
WITH {_OVR},
a AS (SELECT model_version, class, sum(pos) AS P, sum(neg) AS N, sum(neg * (2 * (tp - pos) + pos)) AS area
      FROM run GROUP BY ALL),
g AS (SELECT DISTINCT model_version, r.class::INTEGER AS class FROM scored, range(3) r(class))
SELECT g.model_version, g.class, coalesce(P, 0)::BIGINT AS n_pos, coalesce(N, 0)::BIGINT AS n_neg,
       CASE WHEN P > 0 AND N > 0 THEN area / (2.0 * P * N) END AS auc
FROM g LEFT JOIN a USING (model_version, class)
"""

ROC_CURVE_SQL = f"""
WITH {_OVR},
tot AS (SELECT model_version, class, sum(pos) AS P, sum(neg) AS N, max(idx) AS last FROM run GROUP BY ALL
        HAVING sum(pos) > 0 AND sum(neg) > 0),
nb AS (SELECT r.*, t.P, t.N, t.last, lag(tp) OVER w AS tp_prev, lag(fp) OVER w AS fp_prev,
              lead(tp) OVER w AS tp_next, lead(fp) OVER w AS fp_next
       FROM run r JOIN tot t USING (model_version, class)
       WINDOW w AS (PARTITION BY model_version, class ORDER BY idx)),
kept AS (SELECT * FROM nb WHERE NOT (idx > 0 AND idx < last AND fp_next - 2 * fp + fp_prev = 0
                                     AND tp_next - 2 * tp + tp_prev = 0))
SELECT model_version, class, 0 AS point_index, 'inf'::DOUBLE AS threshold, 0.0 AS fpr, 0.0 AS tpr FROM tot
UNION ALL
SELECT model_version, class, (row_number() OVER (PARTITION BY model_version, class ORDER BY score DESC))::INTEGER,
       score, fp / N, tp / P FROM kept
"""

CONFIDENCE_HISTOGRAM_SQL = f"""
WITH {_F},
d AS (SELECT *, prediction = label AS correct FROM scored),
kinds AS (SELECT DISTINCT model_version, k.correct FROM scored, (VALUES (true), (false)) k(correct)),
r0 AS (SELECT kinds.model_version, kinds.correct, min(d.confidence) AS lo, max(d.confidence) AS hi
       FROM kinds LEFT JOIN d USING (model_version, correct) GROUP BY ALL),
r AS (SELECT model_version, correct,
             CASE WHEN lo IS NULL THEN 0.0 WHEN lo = hi THEN lo - 0.5 ELSE lo END AS lo,
             CASE WHEN hi IS NULL THEN 1.0 WHEN lo = hi THEN hi + 0.5 ELSE hi END AS hi FROM r0),
b AS (SELECT d.model_version, d.correct, least(floor((d.confidence - r.lo) / ((r.hi - r.lo) / 30)), 29)::INTEGER AS bin,
             count(*) AS n
      FROM d JOIN r USING (model_version, correct) GROUP BY ALL)
SELECT r.model_version, r.correct, g.bin::INTEGER AS bin, r.lo + g.bin * (r.hi - r.lo) / 30 AS bin_start,
       r.lo + (g.bin + 1) * (r.hi - r.lo) / 30 AS bin_end, coalesce(b.n, 0)::BIGINT AS n
FROM r, range(30) g(bin) LEFT JOIN b ON b.model_version = r.model_version AND b.correct = r.correct AND b.bin = g.bin
"""

FILTER_OUTCOMES_SQL = f"""
WITH {_F}
SELECT request_id, model_version, label, prediction, confidence, prediction = label AS correct
FROM scored WHERE prediction <> label
"""

MELT_PROBABILITIES_SQL = f"""
WITH {_F}
SELECT request_id, model_version, label, unnest(range(3))::INTEGER AS scored_class, unnest(probability) AS probability
FROM scored
"""

PROBABILITY_BY_CLASS_SQL = f"""
WITH {_F},
vals AS (SELECT model_version, label, unnest(range(3))::INTEGER AS scored_class, unnest(probability) AS value
         FROM scored)
{rs.box_sql('vals', ['model_version', 'label', 'scored_class'])}
"""

PREDICTION_AGREEMENT_SQL = f"""
WITH pc AS ({PREDICT_CLASS_SQL}),
j AS (SELECT a.prediction AS pa, b.prediction AS pb FROM pc a JOIN pc b USING (request_id)
      WHERE a.model_version = 'mh-2026.03' AND b.model_version = 'mh-2026.07')
SELECT 'mh-2026.03' AS version_a, 'mh-2026.07' AS version_b, count(*)::BIGINT AS n_requests,
       count(*) FILTER (WHERE pa <> pb)::BIGINT AS n_mismatch,
       count(*) FILTER (WHERE pa <> pb) / nullif(count(*), 0) AS mismatch_share
FROM j
"""

_RATES = """count(*)::BIGINT AS n_scored, avg((prediction = label)::INTEGER::DOUBLE) AS accuracy,
       count(*) FILTER (WHERE label = 2 AND prediction = 2) / nullif(count(*) FILTER (WHERE label = 2), 0) AS recall_high"""

FIELD_ACCURACY_BY_FACILITY_SQL = f"""
WITH {_F}, req AS (SELECT request_id, arg_min_null(facility_id, received_at) AS facility_id FROM score_requests GROUP BY 1)
SELECT s.model_version, req.facility_id, f.facility_name, {_RATES}
FROM scored s LEFT JOIN req USING (request_id) LEFT JOIN facilities f ON f.facility_id = req.facility_id
GROUP BY s.model_version, req.facility_id, f.facility_name
"""

FIELD_MONITORING_SQL = f"""
WITH {_F}, req AS (SELECT request_id, min(received_at) AS received_at FROM score_requests GROUP BY 1),
m AS (SELECT s.model_version, date_trunc('month', req.received_at)::DATE AS month, {_RATES},
             avg(s.confidence) AS mean_confidence
      FROM scored s LEFT JOIN req USING (request_id) GROUP BY ALL)
SELECT *, CASE WHEN accuracy >= 0.85 THEN 'GOOD' WHEN accuracy >= 0.75 THEN 'FAIR' ELSE 'POOR' END AS grade FROM m
"""

CALIBRATION_BY_CONFIDENCE_SQL = f"""
WITH {_F},
per AS (SELECT model_version, least(floor(confidence * 10), 9)::INTEGER AS bin, count(*) AS n,
               avg(confidence) AS mean_confidence, avg((prediction = label)::INTEGER::DOUBLE) AS accuracy
        FROM scored GROUP BY ALL),
grid AS (SELECT DISTINCT model_version, g.bin::INTEGER AS bin FROM scored, range(10) g(bin)),
o AS (SELECT grid.model_version, grid.bin, grid.bin / 10.0 AS bin_start, (grid.bin + 1) / 10.0 AS bin_end,
             coalesce(per.n, 0)::BIGINT AS n, per.mean_confidence, per.accuracy,
             per.accuracy - per.mean_confidence AS gap
      FROM grid LEFT JOIN per USING (model_version, bin))
SELECT *, sum(n * abs(coalesce(gap, 0))) OVER (PARTITION BY model_version) / sum(n) OVER (PARTITION BY model_version) AS ece
FROM o
"""

LATENCY_BY_APP_VERSION_SQL = """
WITH p AS (SELECT request_id, model_version, arg_min_null(latency_ms, logged_at) AS latency_ms
           FROM app_predictions GROUP BY 1, 2),
a AS (SELECT request_id, arg_min_null(app_version, received_at) AS app_version FROM score_requests GROUP BY 1)
SELECT a.app_version, p.model_version, count(*)::BIGINT AS n, avg(latency_ms) AS mean_ms,
       quantile_cont(latency_ms::DOUBLE, 0.5) AS p50_ms, quantile_cont(latency_ms::DOUBLE, 0.9) AS p90_ms,
       quantile_cont(latency_ms::DOUBLE, 0.99) AS p99_ms
FROM p JOIN a USING (request_id) WHERE latency_ms IS NOT NULL GROUP BY 1, 2
"""

_FIRST_REQUESTS = """
first AS (SELECT request_id, min(received_at) AS received_at, arg_min_null(patient_id, received_at) AS patient_id,
                 arg_min_null(facility_id, received_at) AS facility_id, arg_min_null(vitals, received_at) AS vitals
          FROM score_requests GROUP BY 1)
"""

FIELD_TRAINING_ROWS_SQL = f"""
WITH {_FIRST_REQUESTS},
o AS (SELECT request_id, RiskLevel, recorded_at FROM outcomes WHERE request_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY recorded_at DESC, outcome_id DESC) = 1)
SELECT request_id, patient_id, facility_id, received_at,
       {', '.join(f"vitals[{i}]::DOUBLE AS {v}" for i, v in enumerate(VITALS, 1))}, RiskLevel, recorded_at AS confirmed_at
FROM first JOIN o USING (request_id)
WHERE len(vitals) = 6 AND NOT list_bool_or([x IS NULL OR isnan(x) FOR x IN vitals]) AND RiskLevel IN (0, 1, 2)
"""

MISSED_HIGH_RISK_FOLLOWUP_SQL = f"""
WITH {_F}, {rs.CURATED_CTES}, {_FIRST_REQUESTS},
missed AS (SELECT s.request_id, model_version, patient_id, facility_id, received_at, prediction,
                  probability[3] AS probability_high
           FROM scored s LEFT JOIN first USING (request_id) WHERE label = 2 AND prediction < 2)
SELECT m.*, v.record_id AS next_record_id, v.measured_at AS next_measured_at
FROM missed m LEFT JOIN cur v ON v.patient_id = m.patient_id AND v.measured_at > m.received_at
QUALIFY row_number() OVER (PARTITION BY m.request_id, m.model_version ORDER BY v.measured_at, v.record_id) = 1
"""
