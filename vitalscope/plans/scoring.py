"""Scoring jobs with a stored network and scaler, and their diagnostics."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalscope.functions import network
from vitalscope.functions.arrays import argmax
from vitalscope.functions.keyed import uniform
from vitalscope.operators import curate
from vitalscope.operators import evaluate as ev
from vitalscope.operators import prepare as prep
from vitalscope.operators.profile import box_stats
from vitalscope.operators.ranking import with_places
from vitalscope.operators.score import predict_proba as _proba
from vitalscope.operators.score import request_problem, unpack_request, without_each
from vitalscope.plans import reference_sql as rs
from vitalscope.plans.common import current_records, earliest_requests, risk_names, split_training_rows, training_rows
from vitalscope.plans.field import L2, predictions
from vitalscope.sources import model_store as store
from vitalscope.sources.storage import output_path, saved, write_table
from vitalscope.sources.tables import LABEL, VITALS, read_table

DEFAULT_VERSION = store.DEFAULT_VERSION
HIGH_RISK = 2
# The literal demo records of the phone app: vitals in network input order.
DEMO_RECORDS = [
    ("A", [22.0, 110.0, 72.0, 6.8, 36.9, 68.0]),
    ("B", [34.0, 132.0, 85.0, 8.9, 37.8, 88.0]),
    ("C", [46.0, 158.0, 100.0, 12.5, 39.1, 105.0]),
]


def _name_map(names: dict):
    return F.create_map(*[x for k, v in sorted(names.items()) for x in (F.lit(k), F.lit(v))])


def predict_proba(spark: SparkSession, tables_dir: str, model_version: str = DEFAULT_VERSION) -> DataFrame:
    """Class probabilities of every training row under a stored network."""
    params = store.load_network(spark, tables_dir, model_version)
    scaler = store.load_scaler(spark, tables_dir, model_version)
    rows = training_rows(spark, tables_dir, ["record_id", *VITALS])
    return _proba(rows, params, scaler).select("record_id", F.lit(model_version).alias("model_version"),
                                               "probability")


def score_quantized(spark: SparkSession, tables_dir: str, model_version: str = DEFAULT_VERSION) -> DataFrame:
    """Scores with 8-bit kernels (per-unit symmetric scale), biases exact."""
    params = network.quantize_kernels(store.load_network(spark, tables_dir, model_version))
    scaler = store.load_scaler(spark, tables_dir, model_version)
    rows = training_rows(spark, tables_dir, ["record_id", *VITALS])
    return _proba(rows, params, scaler).select(
        "record_id", F.lit(model_version).alias("model_version"), "probability",
        argmax(F.col("probability")).alias("prediction"))


def quantized_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full-precision against 8-bit predictions over all training rows, per
    stored version; both scores come from one pass over the rows."""
    rows = training_rows(spark, tables_dir, ["record_id", *VITALS])
    parts = []
    for version in store.model_versions(spark, tables_dir):
        params = store.load_network(spark, tables_dir, version)
        scaler = store.load_scaler(spark, tables_dir, version)
        full = _proba(rows, params, scaler, out="p_full")
        both = _proba(full, network.quantize_kernels(params), scaler, out="p_q8")
        diff = F.array_max(F.zip_with("p_full", "p_q8", lambda a, b: F.abs(a - b)))
        parts.append(both.agg(
            F.count(F.lit(1)).cast("bigint").alias("n_rows"),
            F.count_if(argmax(F.col("p_full")) != argmax(F.col("p_q8"))).cast("bigint").alias("n_mismatch"),
            F.max(diff).alias("max_abs_diff")).select(F.lit(version).alias("model_version"), "*"))
    return reduce(DataFrame.unionByName, parts)


def score_demo_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three demo records scored by every stored version."""
    names = risk_names(spark, tables_dir)
    demo = spark.createDataFrame([(r, *v) for r, v in DEMO_RECORDS],
                                 "record string, " + ", ".join(f"{f} double" for f in VITALS))
    parts = []
    for version in store.model_versions(spark, tables_dir):
        params = store.load_network(spark, tables_dir, version)
        scaler = store.load_scaler(spark, tables_dir, version)
        s = _proba(demo, params, scaler)
        parts.append(s.select("record", F.lit(version).alias("model_version"), "probability",
                              argmax(F.col("probability")).alias("prediction"),
                              F.try_element_at(_name_map(names), argmax(F.col("probability"))).alias("class_name"),
                              (F.array_max("probability") * 100.0).alias("confidence_pct")))
    return reduce(DataFrame.unionByName, parts)


# --- app requests ---------------------------------------------------------------------

def distinct_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per request at its earliest arrival, with that arrival's
    payload (retries repeat it; taking the first keeps the result unique
    even if a retry differs)."""
    req = read_table(spark, tables_dir, "score_requests")
    return req.groupBy("request_id").agg(F.min("received_at").alias("received_at"),
                                         F.min_by("vitals", "received_at").alias("vitals"))


def invalid_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests whose vitals array cannot be scored, with the reason."""
    d = distinct_requests(spark, tables_dir)
    return d.select("request_id", request_problem(F.col("vitals")).alias("reason"),
                    F.size("vitals").alias("n_items")) \
        .filter(F.col("reason").isNotNull()) \
        .withColumn("n_items", F.when(F.col("reason") != "missing", F.col("n_items")).cast("int"))


def score_requests(requests: DataFrame, params: dict, scaler: dict, names: dict, version: str) -> DataFrame:
    """Score request rows (``vitals`` arrays); unscorable rows get NULLs."""
    ok = request_problem(F.col("vitals")).isNull()
    s = _proba(unpack_request(requests), params, scaler)
    prob = F.when(ok, F.col("probability"))
    return s.select("request_id", "received_at", F.lit(version).alias("model_version"),
                    prob.alias("probability")).select(
        "request_id", "received_at", "model_version", "probability",
        argmax(F.col("probability")).alias("prediction"),
        F.try_element_at(_name_map(names), argmax(F.col("probability"))).alias("class_name"),
        (F.array_max("probability") * 100.0).alias("confidence_pct"))


def score_requests_batch(spark: SparkSession, tables_dir: str,
                         model_version: str = DEFAULT_VERSION) -> DataFrame:
    """Validate, scale and score every distinct app request; writes the
    scored table and the quarantine of unscorable requests."""
    params = store.load_network(spark, tables_dir, model_version)
    scaler = store.load_scaler(spark, tables_dir, model_version)
    names = risk_names(spark, tables_dir)
    scored = score_requests(distinct_requests(spark, tables_dir), params, scaler, names, model_version)
    write_table(invalid_requests(spark, tables_dir), output_path(spark, tables_dir, "invalid_requests"))
    path = output_path(spark, tables_dir, "scored_requests", model_version)
    write_table(scored, path)
    return spark.read.parquet(path)


def explain_requests(spark: SparkSession, tables_dir: str, model_version: str = DEFAULT_VERSION) -> DataFrame:
    """How much each vital of a scorable app request adds to its high-risk probability.

    Each vital in turn is set to its training mean while the others stay.  One
    pass over the requests works out all six changes."""
    params = store.load_network(spark, tables_dir, model_version)
    scaler = store.load_scaler(spark, tables_dir, model_version)
    requests = distinct_requests(spark, tables_dir).where(request_problem(F.col("vitals")).isNull())
    chances = without_each(unpack_request(requests), params, scaler, HIGH_RISK)
    effects = F.array(*[F.struct(F.lit(v).alias("feature"), F.lit(i).alias("position"), F.col(v).alias("value"),
                                 F.col("chances.whole").alias("probability_high"),
                                 F.col(f"chances.without_{i}").alias("probability_if_mean")) for i, v in enumerate(VITALS)])
    return chances.select("request_id", F.lit(model_version).alias("model_version"), F.inline(effects))


def verify_phone_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether phones compute what the stored network computes, per model and app version.

    A prediction is compared with the stored network's score of the request's first
    arrival; requests that can't be scored and versions without a stored network
    are left out."""
    first = earliest_requests(spark, tables_dir, ["app_version", "vitals"]).where(request_problem(F.col("vitals")).isNull())
    logged = predictions(spark, tables_dir).select("request_id", "model_version", F.col("probability").alias("phone"))
    # Stored once, so that each row is scored by its own version only.
    pairs = saved(unpack_request(logged.join(first, "request_id")).select("model_version", "app_version", "phone", *VITALS), "phone-scores")
    scored = reduce(DataFrame.unionByName, [
        _proba(pairs.where(F.col("model_version") == v), store.load_network(spark, tables_dir, v), store.load_scaler(spark, tables_dir, v))
        for v in store.model_versions(spark, tables_dir)])
    apart = F.array_max(F.zip_with("phone", "probability", lambda a, b: F.abs(a - b)))
    return scored.groupBy("model_version", "app_version").agg(
        F.count(F.lit(1)).alias("n_compared"), F.count_if(argmax(F.col("phone")) != argmax(F.col("probability"))).alias("n_mismatch"),
        F.max(apart).alias("max_abs_diff"))


def patient_current_risk(spark: SparkSession, tables_dir: str,
                         model_version: str = DEFAULT_VERSION) -> DataFrame:
    """Each patient's latest complete reading, scored."""
    cur = current_records(spark, tables_dir, ["patient_id", "measured_at", *VITALS]).filter(F.col("patient_id").isNotNull() & curate.vitals_complete())
    latest = curate.current_by(cur.select("patient_id", "record_id", "measured_at", *VITALS),
                               "patient_id", ["measured_at", "record_id"])
    params = store.load_network(spark, tables_dir, model_version)
    scaler = store.load_scaler(spark, tables_dir, model_version)
    names = risk_names(spark, tables_dir)
    s = _proba(latest, params, scaler)
    pred = argmax(F.col("probability"))
    return s.select("patient_id", "record_id", "measured_at", pred.alias("prediction"),
                    F.try_element_at(_name_map(names), pred).alias("class_name"),
                    (F.array_max("probability") * 100.0).alias("confidence_pct"))


def request_feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shift of field request vitals from the training data, in training
    standard deviations, per vital."""
    train = split_training_rows(spark, tables_dir, VITALS).filter(F.col("split") == "train")
    ref = prep.fit_scaler(train, VITALS)
    req = unpack_request(distinct_requests(spark, tables_dir)).filter(
        request_problem(F.col("vitals")).isNull())
    aggs = [F.count(F.lit(1)).alias("n_requests")]
    for i, f in enumerate(VITALS):
        aggs += [F.avg(f).alias(f"m_{i}"), F.stddev_pop(f).alias(f"s_{i}")]
    stats = req.agg(*aggs)
    field = stats.select("n_requests", F.inline(F.array(*[
        F.struct(F.lit(i).alias("position"), F.col(f"m_{i}").alias("request_mean"),
                 F.col(f"s_{i}").alias("request_std")) for i in range(len(VITALS))])))
    return ref.join(field.withColumn("position", F.col("position").cast("int")), "position").select(
        "feature", "position", F.col("mean").alias("train_mean"), F.col("scale").alias("train_scale"),
        F.col("n_requests").cast("bigint"), "request_mean", "request_std",
        ((F.col("request_mean") - F.col("mean")) / F.col("scale")).alias("shift"),
        (F.col("request_std") / F.col("scale")).alias("std_ratio"))


def facility_request_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shift of each facility's monthly request vitals from the training data,
    to find devices or sites that measure differently."""
    train = split_training_rows(spark, tables_dir, VITALS).filter(F.col("split") == "train")
    requests = earliest_requests(spark, tables_dir, ["facility_id", "vitals"]).filter(
        request_problem(F.col("vitals")).isNull())
    stats = unpack_request(requests).groupBy(
        "facility_id", F.trunc("received_at", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_requests"),
        *[f(v).alias(f"{f.__name__}_{v}") for v in VITALS for f in (F.avg, F.stddev_pop)])
    long = stats.select("facility_id", "month", "n_requests", F.inline(F.array(*[F.struct(
        F.lit(v).alias("feature"), F.col(f"avg_{v}").alias("request_mean"),
        F.col(f"stddev_pop_{v}").alias("request_std")) for v in VITALS])))
    # The fitted scaler has one row per vital.
    return long.join(F.broadcast(prep.fit_scaler(train, VITALS)), "feature").select(
        "facility_id", "month", "feature", F.col("position").cast("int"), "n_requests", "request_mean", "request_std",
        ((F.col("request_mean") - F.col("mean")) / F.col("scale")).alias("shift"),
        (F.col("request_std") / F.col("scale")).alias("std_ratio"))


def model_roundtrip(spark: SparkSession, tables_dir: str, model_version: str = DEFAULT_VERSION) -> DataFrame:
    """Store a version's network and scaler, read them back in a new job,
    and check the reloaded model scores every training row identically."""
    weights = read_table(spark, tables_dir, "model_weights").filter(F.col("model_version") == model_version)
    scaler_row = read_table(spark, tables_dir, "scaler_params").filter(F.col("model_version") == model_version)
    path = output_path(spark, tables_dir, "models", model_version)
    store.save_model(weights, scaler_row, path)
    w2, s2 = store.read_model(spark, path)
    params2 = network.params_from_rows(store.weights_rows(w2, model_version))
    scaler2 = store.scaler_from_row(s2.limit(2).collect()[0])
    original = predict_proba(spark, tables_dir, model_version)
    rows = training_rows(spark, tables_dir, ["record_id", *VITALS])
    again = _proba(rows, params2, scaler2, out="p2").select("record_id", "p2")
    n_diff = original.join(again, "record_id").filter(F.col("probability") != F.col("p2")).count()
    if n_diff:
        raise AssertionError(f"reloaded model scores {n_diff} rows differently")
    return w2


# --- held-out diagnostics ---------------------------------------------------------------

def scored_test_rows(spark: SparkSession, tables_dir: str, model_version: str = DEFAULT_VERSION,
                     params: dict | None = None, scaler: dict | None = None, split: DataFrame | None = None) -> DataFrame:
    """Test rows of ``split`` (by default that of the current training rows), scored by a stored or given model."""
    params = params or store.load_network(spark, tables_dir, model_version)
    scaler = scaler or store.load_scaler(spark, tables_dir, model_version)
    test = (split or split_training_rows(spark, tables_dir, VITALS)).filter(F.col("split") == "test")
    s = _proba(test.select("record_id", *VITALS, LABEL), params, scaler)
    p = F.col("probability")
    return s.select("record_id", F.lit(model_version).alias("model_version"), *VITALS,
                    F.col(LABEL).alias("label"), "probability", argmax(p).alias("prediction"),
                    F.array_max(p).alias("confidence"))


def permutation_importance_of(test: DataFrame, params: dict, scaler: dict, version: str) -> DataFrame:
    """Accuracy lost when each vital is shuffled once across ``test`` rows.

    One order by feature and keyed draw ranks all permutations together; values
    move by an equi-join on (feature, position); all permuted copies are scored
    in one UDF pass.  ``test`` is read several times, so it should be a stored
    table."""
    n = test.count()
    base = with_places(test.select("record_id", *VITALS, "label"), [F.col("record_id")], "pos")
    long = test.select("record_id", F.explode(F.array(*[
        F.struct(F.lit(i).alias("feature_index"), F.lit(f).alias("feature"),
                 F.col(f).cast("double").alias("value")) for i, f in enumerate(VITALS)])).alias("x")
    ).select("record_id", "x.*")
    long = long.withColumn("_u", uniform(F.concat(F.lit("perm_"), F.col("feature")), "record_id"))
    donors = with_places(long, [F.col("feature_index"), F.col("_u"), F.col("record_id")], "_place").select(
        "feature_index", "feature", (F.col("_place") - F.col("feature_index") * n).alias("pos"), F.col("value").alias("_donor"))
    copies = base.join(donors, "pos")
    copies = copies.withColumns({f: F.when(F.col("feature") == f, F.col("_donor"))
                                 .otherwise(F.col(f).cast("double")) for f in VITALS})
    scored = _proba(copies, params, scaler)
    right = (argmax(F.col("probability")) == F.col("label")).cast("double")
    permuted = scored.groupBy("feature", "feature_index").agg(F.avg(right).alias("permuted_accuracy"))
    baseline = _proba(test, params, scaler).agg(
        F.avg((argmax(F.col("probability")) == F.col("label")).cast("double")).alias("baseline_accuracy"))
    one = F.lit(1).alias("_one")
    return permuted.select("*", one).join(baseline.select("*", one), "_one").select(
        F.lit(version).alias("model_version"), "feature", F.col("feature_index").cast("int"),
        "baseline_accuracy", "permuted_accuracy",
        (F.col("baseline_accuracy") - F.col("permuted_accuracy")).alias("drop"))


def permutation_importance(spark: SparkSession, tables_dir: str,
                           model_version: str = DEFAULT_VERSION) -> DataFrame:
    """Accuracy lost on test rows when each vital is shuffled once."""
    params = store.load_network(spark, tables_dir, model_version)
    scaler = store.load_scaler(spark, tables_dir, model_version)
    test = split_training_rows(spark, tables_dir, VITALS).filter(F.col("split") == "test") \
        .select("record_id", *VITALS, F.col(LABEL).alias("label"))
    # The test rows feed a count, two rankings and two scoring passes:
    # store them once.
    return permutation_importance_of(saved(test, "test-rows"), params, scaler, model_version)


def rank_features(importance: DataFrame, threshold: float = 0.005) -> DataFrame:
    """Rank by drop, largest first; ties put the later feature first."""
    from pyspark.sql import Window
    w = Window.partitionBy("model_version").orderBy(F.col("drop").desc(), F.col("feature_index").desc())
    return importance.select("model_version", "feature", F.row_number().over(w).cast("int").alias("rank"),
                             "drop", (F.col("drop") > threshold).alias("important"))


def rank_importance(spark: SparkSession, tables_dir: str, model_version: str = DEFAULT_VERSION) -> DataFrame:
    """Vitals ranked by importance drop and flagged above 0.005."""
    return rank_features(permutation_importance(spark, tables_dir, model_version))


def diagnose_model(spark: SparkSession, tables_dir: str, model_version: str = DEFAULT_VERSION) -> DataFrame:
    """Score held-out test rows with a stored model, write every evaluation
    table next to it, and return the per-class report."""
    params = store.load_network(spark, tables_dir, model_version)
    scaler = store.load_scaler(spark, tables_dir, model_version)
    return write_diagnostics(scored_test_rows(spark, tables_dir, model_version, params, scaler), params, scaler, model_version,
                             risk_names(spark, tables_dir), output_path(spark, tables_dir, "diagnostics", model_version))


def write_diagnostics(scored: DataFrame, params: dict, scaler: dict, version: str, names: dict, folder: str) -> DataFrame:
    """Write every evaluation table of rows that the network ``params`` scored
    to ``folder`` and return the per-class report."""
    spark = scored.sparkSession
    scored = saved(scored, "scored-test-rows")
    g = ["model_version"]
    conf = ev.confusion_matrix(scored, g).persist()
    penalty = float(L2 * sum((params[f"{k}/kernel"] ** 2).sum() for k in (0, 2)))
    metrics = ev.evaluate(scored, g).withColumns({
        "l2_penalty": F.lit(penalty), "loss": F.col("cross_entropy") + F.lit(penalty)})
    melted = ev.melt_probabilities(scored, ["record_id", "model_version"]).withColumnRenamed("probability", "value")
    importance = permutation_importance_of(scored.select("record_id", *VITALS, "label"), params, scaler, version).persist()
    tables = {
        "confusion_matrix": conf,
        "confusion_normalized": ev.confusion_normalized(conf, g),
        "roc_curve": ev.roc_curve(scored, g),
        "roc_auc": ev.roc_auc(scored, g),
        "confidence_histogram": ev.confidence_histogram(scored, g),
        "probability_by_class": box_stats(melted, ["model_version", "label", "scored_class"]),
        "permutation_importance": importance,
        "rank_importance": rank_features(importance),
        "evaluate": metrics,
        "grade_accuracy": metrics.select("model_version", "accuracy", ev.grade(F.col("accuracy")).alias("grade")),
        "classification_report": ev.classification_report(conf, g, names).orderBy("_o").drop("_o"),
    }
    for name, df in tables.items():
        write_table(df, f"{folder}/{name}")
    conf.unpersist()
    importance.unpersist()
    return spark.read.parquet(f"{folder}/classification_report")


# --- reference SQL (DuckDB) ------------------------------------------------------

INVALID_REQUESTS_SQL = """
WITH d AS (SELECT request_id, arg_min_null(vitals, received_at) AS vitals FROM score_requests GROUP BY 1),
r AS (SELECT request_id,
             CASE WHEN vitals IS NULL THEN 'missing' WHEN len(vitals) <> 6 THEN 'wrong_length'
                  WHEN list_bool_or([x IS NULL OR isnan(x) FOR x IN vitals]) THEN 'null_item' END AS reason,
             CASE WHEN vitals IS NOT NULL THEN len(vitals) END::INTEGER AS n_items
      FROM d)
SELECT * FROM r WHERE reason IS NOT NULL
"""

_V = "mh-2026.07"

PREDICT_PROBA_SQL = f"""
WITH {rs.CURATED_CTES}, xin AS ({rs.long_vitals('train_rows', 'record_id')}),
{rs.forward_sql('xin', 'record_id', _V)}
SELECT record_id, '{_V}' AS model_version, probability FROM prob
"""

SCORE_QUANTIZED_SQL = f"""
WITH {rs.CURATED_CTES}, xin AS ({rs.long_vitals('train_rows', 'record_id')}),
{rs.forward_sql('xin', 'record_id', _V, quantized=True)}
SELECT record_id, '{_V}' AS model_version, probability, {rs.ARGMAX_SQL} AS prediction FROM prob
"""

PATIENT_CURRENT_RISK_SQL = f"""
WITH {rs.CURATED_CTES},
usable AS (SELECT * FROM cur WHERE patient_id IS NOT NULL AND {rs.ALL_VITALS_PRESENT}
           QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY measured_at DESC, record_id DESC) = 1),
xin AS ({rs.long_vitals('usable', 'record_id')}),
{rs.forward_sql('xin', 'record_id', _V)}
SELECT u.patient_id, u.record_id, u.measured_at, {rs.ARGMAX_SQL} AS prediction, r.class_name,
       100 * list_max(probability) AS confidence_pct
FROM usable u JOIN prob USING (record_id) LEFT JOIN risk_levels r ON r.RiskLevel = {rs.ARGMAX_SQL}
"""

SCORE_REQUESTS_BATCH_SQL = f"""
WITH d AS (SELECT request_id, min(received_at) AS received_at, arg_min_null(vitals, received_at) AS vitals
           FROM score_requests GROUP BY 1),
ok AS (SELECT * FROM d WHERE vitals IS NOT NULL AND len(vitals) = 6
         AND NOT list_bool_or([x IS NULL OR isnan(x) FOR x IN vitals])),
xin AS (SELECT request_id, ['{"', '".join(rs.VITAL_COLUMNS.split(", "))}'][i] AS feature, vitals[i]::DOUBLE AS x
        FROM ok, range(1, 7) t(i)),
{rs.forward_sql('xin', 'request_id', _V)}
SELECT d.request_id, d.received_at, '{_V}' AS model_version, prob.probability,
       {rs.ARGMAX_SQL} AS prediction, r.class_name, 100 * list_max(prob.probability) AS confidence_pct
FROM d LEFT JOIN prob USING (request_id) LEFT JOIN risk_levels r ON r.RiskLevel = {rs.ARGMAX_SQL}
"""

REQUEST_FEATURE_DRIFT_SQL = f"""
WITH {rs.CURATED_CTES}, {rs.split_ctes('train_rows', 'record_id', 'RiskLevel')},
ref AS ({' UNION ALL '.join(f"SELECT '{v}' AS feature, {i} AS position, avg({v}::DOUBLE) AS train_mean, coalesce(nullif(stddev_pop({v}::DOUBLE), 0), 1) AS train_scale FROM split_rows WHERE split = 'train'" for i, v in enumerate(rs.VITAL_COLUMNS.split(", ")))}),
d AS (SELECT request_id, arg_min_null(vitals, received_at) AS vitals FROM score_requests GROUP BY 1),
ok AS (SELECT * FROM d WHERE vitals IS NOT NULL AND len(vitals) = 6
         AND NOT list_bool_or([x IS NULL OR isnan(x) FOR x IN vitals])),
fld AS (SELECT i - 1 AS position, count(*)::BIGINT AS n_requests, avg(vitals[i]::DOUBLE) AS request_mean,
               stddev_pop(vitals[i]::DOUBLE) AS request_std
        FROM ok, range(1, 7) t(i) GROUP BY i)
SELECT ref.feature, ref.position::INTEGER AS position, train_mean, train_scale, n_requests, request_mean, request_std,
       (request_mean - train_mean) / train_scale AS shift, request_std / train_scale AS std_ratio
FROM ref JOIN fld USING (position)
"""

FACILITY_REQUEST_DRIFT_SQL = f"""
WITH {rs.CURATED_CTES}, {rs.split_ctes('train_rows', 'record_id', 'RiskLevel')},
ref AS ({' UNION ALL '.join(f"SELECT '{v}' AS feature, {i} AS position, avg({v}::DOUBLE) AS mean, coalesce(nullif(stddev_pop({v}::DOUBLE), 0), 1) AS scale FROM split_rows WHERE split = 'train'" for i, v in enumerate(VITALS))}),
d AS (SELECT request_id, min(received_at) AS received_at, arg_min_null(facility_id, received_at) AS facility_id,
             arg_min_null(vitals, received_at) AS vitals FROM score_requests GROUP BY 1),
fld AS (SELECT facility_id, date_trunc('month', received_at)::DATE AS month, i - 1 AS position, count(*)::BIGINT AS n_requests,
               avg(vitals[i]::DOUBLE) AS request_mean, stddev_pop(vitals[i]::DOUBLE) AS request_std
        FROM d, range(1, 7) t(i)
        WHERE len(vitals) = 6 AND NOT list_bool_or([x IS NULL OR isnan(x) FOR x IN vitals]) GROUP BY ALL)
SELECT facility_id, month, feature, position::INTEGER AS position, n_requests, request_mean, request_std,
       (request_mean - mean) / scale AS shift, request_std / scale AS std_ratio
FROM fld JOIN ref USING (position)
"""

SCORE_DEMO_RECORDS_SQL = " UNION ALL ".join(
    f"""SELECT * FROM (
WITH demo(record, feature, x) AS (VALUES {', '.join(f"('{r}', '{f}', {x})" for r, xs in DEMO_RECORDS for f, x in zip(rs.VITAL_COLUMNS.split(', '), xs))}),
{rs.forward_sql('demo', 'record', ver)}
SELECT record, '{ver}' AS model_version, probability, {rs.ARGMAX_SQL} AS prediction, r.class_name,
       100 * list_max(probability) AS confidence_pct
FROM prob LEFT JOIN risk_levels r ON r.RiskLevel = {rs.ARGMAX_SQL})"""
    for ver in ("mh-2026.03", "mh-2026.07"))

_FEATURE_INDEX = " ".join(f"WHEN '{v}' THEN {i}" for i, v in enumerate(rs.VITAL_COLUMNS.split(", ")))

_TEST_CTES = f"""{rs.CURATED_CTES}, {rs.split_ctes('train_rows', 'record_id', 'RiskLevel')},
test AS (SELECT record_id, {rs.VITAL_COLUMNS}, RiskLevel AS label FROM split_rows WHERE split = 'test')"""

PERMUTATION_IMPORTANCE_SQL = f"""
WITH {_TEST_CTES},
own AS ({rs.long_vitals('test', 'record_id')}),
posk AS (SELECT record_id, row_number() OVER (ORDER BY record_id) AS p FROM test),
don AS (SELECT feature AS pf, row_number() OVER (PARTITION BY feature
               ORDER BY {rs.u_sql("('perm_' || feature)", 'record_id')}, record_id) AS p, x AS dx FROM own),
copies AS (
  SELECT f.pf || ':' || CAST(o.record_id AS VARCHAR) AS ckey, f.pf, o.record_id, o.feature,
         CASE WHEN o.feature = f.pf THEN d.dx ELSE o.x END AS x
  FROM (SELECT DISTINCT feature AS pf FROM own) f CROSS JOIN own o
  JOIN posk ON posk.record_id = o.record_id
  JOIN don d ON d.pf = f.pf AND d.p = posk.p),
base_in AS (SELECT CAST(record_id AS VARCHAR) AS ckey, feature, x FROM own),
cin AS (SELECT ckey, feature, x FROM copies UNION ALL SELECT ckey, feature, x FROM base_in),
{rs.forward_sql('cin', 'ckey', _V)},
keyed AS (SELECT DISTINCT ckey, pf, record_id FROM copies
          UNION ALL SELECT CAST(record_id AS VARCHAR), NULL, record_id FROM test),
right_rows AS (SELECT k.pf, ({rs.ARGMAX_SQL} = t.label)::INTEGER::DOUBLE AS ok
               FROM prob JOIN keyed k USING (ckey) JOIN test t ON t.record_id = k.record_id),
base AS (SELECT avg(ok) AS baseline_accuracy FROM right_rows WHERE pf IS NULL),
perm AS (SELECT pf AS feature, avg(ok) AS permuted_accuracy FROM right_rows WHERE pf IS NOT NULL GROUP BY 1)
SELECT '{_V}' AS model_version, feature, (CASE feature {_FEATURE_INDEX} END)::INTEGER AS feature_index,
       baseline_accuracy, permuted_accuracy, baseline_accuracy - permuted_accuracy AS "drop"
FROM perm, base
"""

RANK_IMPORTANCE_SQL = f"""
WITH imp AS ({PERMUTATION_IMPORTANCE_SQL})
SELECT model_version, feature,
       (row_number() OVER (PARTITION BY model_version ORDER BY "drop" DESC, feature_index DESC))::INTEGER AS rank,
       "drop", "drop" > 0.005 AS important
FROM imp
"""

DIAGNOSE_MODEL_SQL = f"""
WITH {_TEST_CTES}, xin AS ({rs.long_vitals('test', 'record_id')}),
{rs.forward_sql('xin', 'record_id', _V)},
dscored AS (SELECT '{_V}' AS model_version, t.label, {rs.ARGMAX_SQL} AS prediction
            FROM prob JOIN test t USING (record_id)),
{rs.confusion_sql('dscored', ['model_version'])}
{rs.report_sql(['model_version'])}
"""

QUANTIZED_AGREEMENT_SQL = " UNION ALL ".join(
    f"""SELECT * FROM (
WITH {rs.CURATED_CTES}, xin AS ({rs.long_vitals('train_rows', 'record_id')}),
{rs.forward_sql('xin', 'record_id', ver)}, full_p AS (SELECT * FROM prob)
SELECT '{ver}' AS model_version, count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE (list_position(a.probability, list_max(a.probability)))
                        <> (list_position(b.probability, list_max(b.probability))))::BIGINT AS n_mismatch,
       max(list_max(list_transform(list_zip(a.probability, b.probability), lambda z: abs(z[1] - z[2])))) AS max_abs_diff
FROM full_p a JOIN (
  WITH {rs.CURATED_CTES}, xin AS ({rs.long_vitals('train_rows', 'record_id')}),
  {rs.forward_sql('xin', 'record_id', ver, quantized=True)}
  SELECT * FROM prob) b USING (record_id))"""
    for ver in ("mh-2026.03", "mh-2026.07"))

SCORE_REQUESTS_STREAM_SQL = f"""
WITH b AS ({SCORE_REQUESTS_BATCH_SQL})
SELECT r.request_id, r.received_at, b.model_version, b.probability, b.prediction, b.class_name, b.confidence_pct
FROM score_requests r JOIN b USING (request_id)
"""

_OK_REQUESTS = """
d AS (SELECT request_id, arg_min_null(vitals, received_at) AS vitals, arg_min_null(app_version, received_at) AS app_version
      FROM score_requests GROUP BY 1),
ok AS (SELECT * FROM d WHERE vitals IS NOT NULL AND len(vitals) = 6 AND NOT list_bool_or([x IS NULL OR isnan(x) FOR x IN vitals]))"""
_NAMES = "['" + "', '".join(VITALS) + "']"

#: Every request stands seven times among the inputs: as it is, and with each vital at its mean.
EXPLAIN_REQUESTS_SQL = f"""
WITH {_OK_REQUESTS},
xin AS (SELECT {{'id': request_id, 'change': c}} AS key, {_NAMES}[i] AS feature,
               CASE WHEN c <> i THEN vitals[i]::DOUBLE END AS x
        FROM ok, range(0, 7) cs(c), range(1, 7) t(i)),
{rs.forward_sql('xin', 'key', _V)}
SELECT ok.request_id, '{_V}' AS model_version, {_NAMES}[b.key.change] AS feature, (b.key.change - 1)::INTEGER AS position,
       ok.vitals[b.key.change]::DOUBLE AS value, a.probability[3] AS probability_high, b.probability[3] AS probability_if_mean
FROM ok JOIN prob a ON a.key.id = ok.request_id AND a.key.change = 0 JOIN prob b ON b.key.id = ok.request_id AND b.key.change > 0
"""

VERIFY_PHONE_SCORES_SQL = " UNION ALL ".join(f"""
SELECT * FROM (
WITH {_OK_REQUESTS},
xin AS (SELECT request_id, {_NAMES}[i] AS feature, vitals[i]::DOUBLE AS x FROM ok, range(1, 7) t(i)),
{rs.forward_sql('xin', 'request_id', v)},
p AS (SELECT request_id, any_value(probability) AS phone FROM app_predictions
      WHERE model_version = '{v}' AND probability IS NOT NULL GROUP BY 1)
SELECT '{v}' AS model_version, ok.app_version, count(*)::BIGINT AS n_compared,
       count(*) FILTER (WHERE list_position(phone, list_max(phone)) <> list_position(probability, list_max(probability)))::BIGINT AS n_mismatch,
       max(list_max([abs(phone[i] - probability[i]) FOR i IN range(1, 4)])) AS max_abs_diff
FROM p JOIN prob USING (request_id) JOIN ok USING (request_id) GROUP BY 2)""" for v in ("mh-2026.03", "mh-2026.07"))
