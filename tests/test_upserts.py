"""Upserts are idempotent and converge to the batch result on extended input."""

import os

from pyspark.sql import functions as F

from tests.conftest import tables
from vitalscope.operators import curate
from vitalscope.plans.curation import OUTCOMES_TABLES, upsert_vitals
from vitalscope.sources.state import KeptTables
from vitalscope.sources.tables import read_table, read_vitals


def test_vitals_upsert_in_two_deliveries(spark, scratch):
    raw = read_vitals(spark, tables("sf0.001"))
    micros = F.unix_micros(F.col("ingested_at").cast("timestamp"))
    cut = raw.agg(F.percentile_approx(micros, 0.6)).first()[0]
    early = raw.filter(micros <= cut)
    path = os.path.join(scratch, "state")
    upsert_vitals(spark, early, path)
    upsert_vitals(spark, early, path)                   # rerun: no change
    state = upsert_vitals(spark, raw, path)             # extended input
    got = state.read("curated")
    want = curate.training_rows(raw)
    assert got.count() == want.count() == got.select("record_id").distinct().count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    q_got = state.read("quarantined")
    q_want = curate.quarantine(raw)
    assert q_got.exceptAll(q_want).count() == 0 and q_want.exceptAll(q_got).count() == 0


def test_outcomes_merge_is_idempotent(spark, scratch):
    out = read_table(spark, tables("sf0.001"), "outcomes").where("request_id is not null")
    for rows in (out.filter(F.col("outcome_id") % 2 == 0), out, out):
        KeptTables(spark, scratch + "/outcomes", "request_id").update(rows, OUTCOMES_TABLES)
    got = KeptTables(spark, scratch + "/outcomes", "request_id").read("outcomes")
    want = curate.current_outcomes(out)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def files(path):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(path) for f in names}


def test_few_records_rewrite_few_buckets(spark, scratch):
    """An interrupted update, left as files without a list, changes nothing."""
    raw = read_vitals(spark, tables("sf0.001"))
    path = os.path.join(scratch, "state")
    state = upsert_vitals(spark, raw, path)
    records, before = state.read("current"), files(path)
    n = records.count()
    few = records.limit(3).withColumns({"ingested_at": F.expr("ingested_at + interval 1 year"), "Age": F.lit(99)})
    few.withColumn("bucket", F.lit(0)).write.partitionBy("bucket").parquet(f"{path}/current/edition=stopped")
    os.makedirs(f"{path}/lists/list=2")
    assert upsert_vitals(spark, raw.limit(0), path).read("current").count() == n
    again = KeptTables(spark, path, "record_id")
    touched = again.update(few, {"current": lambda old, new, rows: curate.merged_vitals(old["current"], rows)})
    assert 1 <= len(touched) <= 3
    now = KeptTables(spark, path, "record_id").read("current")
    assert now.count() == n and now.where("Age = 99").count() == 3
    after = files(path)
    assert all(after[f] == t for f, t in before.items())
    written = {os.path.dirname(f) for f in after.keys() - before.keys() if f.endswith(".parquet") and "/current/" in f and "stopped" not in f}
    assert len(written) == len(touched)
