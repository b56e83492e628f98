"""Streams equal their batch jobs, also across a stop and restart."""

import os

import pyarrow.parquet as pq
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.conftest import tables
from vitalscope.operators import curate
from vitalscope.operators.score import request_problem
from vitalscope.plans import field, scoring
from vitalscope.sources.tables import read_table, read_vitals
from vitalscope.streaming import field_metrics, ingest
from vitalscope.streaming import scoring as stream_scoring


def split_into_files(spark, df, order_col, folder, name, parts=4):
    """Write a table as several files in arrival order (oldest first)."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))  # small test table
    for i in range(1, parts + 1):
        chunk = ranked.filter(F.col("_part") == i).drop("_part").toArrow()
        pq.write_table(chunk, os.path.join(folder, f"{name}-{i:03d}.parquet"))
        # distinct modification times keep the arrival order
        t = 1_700_000_000 + i
        os.utime(os.path.join(folder, f"{name}-{i:03d}.parquet"), (t, t))


def test_ingest_stream_restart_equals_batch(spark, scratch):
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    raw = read_table(spark, tables("sf0.001"), "vitals")
    split_into_files(spark, raw, "ingested_at", src, "vitals")
    folder = os.path.join(scratch, "job")
    ingest.run_ingest_stream(spark, f"{src}/vitals*.parquet", folder, files_per_batch=1, max_batches=1)
    first = ingest.curated_from_changes(spark, folder).count()
    ingest.run_ingest_stream(spark, f"{src}/vitals*.parquet", folder)
    got = ingest.curated_from_changes(spark, folder)
    want = curate.training_rows(read_vitals(spark, tables("sf0.001")))
    assert first < want.count()
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    q_stream = ingest.quarantine_from_changes(spark, folder)
    q_batch = curate.quarantine(read_vitals(spark, tables("sf0.001")))
    assert q_stream.exceptAll(q_batch).count() == 0 and q_batch.exceptAll(q_stream).count() == 0


def test_score_stream_exactly_once_across_restart(spark, scratch):
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    req = read_table(spark, tables("sf0.001"), "score_requests")
    split_into_files(spark, req, "received_at", src, "score_requests")
    folder = os.path.join(scratch, "job")
    stream_scoring.run_score_stream(spark, tables("sf0.001"), f"{src}/score_requests*.parquet", folder,
                                    files_per_batch=1, max_batches=2)
    stream_scoring.run_score_stream(spark, tables("sf0.001"), f"{src}/score_requests*.parquet", folder)
    out = stream_scoring.read_scored(spark, folder)
    assert out.count() == req.count()
    batch = scoring.score_requests_batch(spark, tables("sf0.001")).select(
        "request_id", F.col("prediction").alias("bp"), F.col("probability").alias("bprob"))
    j = out.join(batch, "request_id")
    assert j.count() == req.count()
    assert j.filter(~F.col("prediction").eqNullSafe(F.col("bp"))).count() == 0
    assert j.filter(~F.col("probability").eqNullSafe(F.col("bprob"))).count() == 0


def test_field_metrics_stream_restart_equals_batch(spark, scratch):
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    split_into_files(spark, read_table(spark, tables("sf0.001"), "app_predictions"), "logged_at", src,
                     "app_predictions", 3)
    split_into_files(spark, read_table(spark, tables("sf0.001"), "outcomes"), "recorded_at", src, "outcomes", 3)
    folder = os.path.join(scratch, "job")
    field_metrics.run_field_metrics_stream(spark, f"{src}/app_predictions*.parquet", f"{src}/outcomes*.parquet",
                                           folder, files_per_batch=1, max_batches=1)
    field_metrics.run_field_metrics_stream(spark, f"{src}/app_predictions*.parquet", f"{src}/outcomes*.parquet",
                                           folder)
    got = field_metrics.matrix_from_deltas(spark, folder)
    want = field.confusion_matrix(spark, tables("sf0.001"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_field_metrics_keep_large_ids_and_local_times_apart(spark, scratch):
    """Outcomes made up for this test: ids that only 64 bits tell apart, and an hour
    that a change of clocks repeats."""
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        spark.sql("""SELECT * FROM VALUES (1L, 'm', array(0.8D, 0.1D, 0.1D), 5, timestamp_ntz'2026-01-01 00:00:00'),
                     (2L, 'm', array(0.8D, 0.1D, 0.1D), 5, timestamp_ntz'2026-10-25 02:30:00'),
                     (2L, 'm', array(0.1D, 0.8D, 0.1D), 5, timestamp_ntz'2026-10-25 02:29:00')
                     AS t(request_id, model_version, probability, latency_ms, logged_at)""").coalesce(1).write.parquet(f"{scratch}/app_predictions.parquet")
        spark.sql("""SELECT outcome_id, request_id, null AS patient_id, recorded_at, RiskLevel, 'final' AS status, 'nurse' AS recorded_by FROM VALUES
                     (9007199254740993L, 1L, timestamp_ntz'2026-02-01 00:00:00', 2), (9007199254740992L, 1L, timestamp_ntz'2026-02-01 00:00:00', 1),
                     (7L, 2L, timestamp_ntz'2026-03-29 02:30:00', 1), (8L, 2L, timestamp_ntz'2026-03-29 03:10:00', 0), (9L, null, timestamp_ntz'2026-03-29 03:10:00', 0)
                     AS t(outcome_id, request_id, recorded_at, RiskLevel)""").selectExpr(
            "outcome_id", "request_id", "cast(patient_id as bigint) patient_id", "recorded_at", "RiskLevel", "status", "recorded_by"
        ).coalesce(1).write.parquet(f"{scratch}/outcomes.parquet")
        got = {(r.label, r.prediction): r.n for r in field_metrics.field_metrics_stream(spark, scratch).collect() if r.n}
        want = {(r.label, r.prediction): r.n for r in field.confusion_matrix(spark, scratch).collect() if r.n}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == want == {(2, 0): 1, (0, 1): 1}


def test_retried_requests_are_scored_by_their_own_payload(spark, scratch):
    """Where a retry repeats the payload its score is that of the batch job; where it
    differs, as in the odd tables, each row gets the score of what it brought."""
    d = tables("odd")
    out = stream_scoring.score_requests_stream(spark, d)
    requests = read_table(spark, d, "score_requests")
    assert out.count() == requests.count()
    usable = requests.select("request_id", "received_at", request_problem(F.col("vitals")).isNull().alias("usable"))
    both = out.join(usable, ["request_id", "received_at"])
    assert both.where("usable <> (prediction is not null)").isEmpty()
    assert not requests.groupBy("request_id").agg(F.count_distinct(F.coalesce(F.to_json("vitals"), F.lit(""))).alias("n")).where("n > 1").isEmpty()
