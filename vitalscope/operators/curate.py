"""Curation of versioned records: current versions, validity and upserts.

Vitals arrive more than once: exact copies (double delivery) and corrections
with a later ``ingested_at``.  The current version of a record is its row with
the latest ``ingested_at``.  All steps are grouped aggregations on the record
key, so Spark combines map-side before the shuffle and no record is ever
collected to one task beyond its own few versions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalscope.sources.tables import LABEL, VITALS

VALID_LABELS = [0, 1, 2]


def current_by(df: DataFrame, key: str, order: list[str], keep: list[str] | None = None,
               extra_aggs: dict[str, Column] | None = None) -> DataFrame:
    """One row per ``key``: the row with the largest ``order`` tuple.

    ``max_by`` over a struct is a partial aggregate, so the combine happens
    before the shuffle.  ``extra_aggs`` are further aggregates per key.
    """
    keep = keep if keep is not None else [c for c in df.columns if c != key]
    ordering = F.col(order[0]) if len(order) == 1 else F.struct(*order)
    aggs = [F.max_by(F.struct(*keep), ordering).alias("_cur")]
    for name, expr in (extra_aggs or {}).items():
        aggs.append(expr.alias(name))
    out = df.groupBy(key).agg(*aggs)
    return out.select(key, "_cur.*", *(extra_aggs or {}).keys())


def current_vitals(vitals: DataFrame, with_versions: bool = False) -> DataFrame:
    """Current version of every record (copies count once)."""
    extra = {"n_versions": F.count_distinct("ingested_at")} if with_versions else None
    return current_by(vitals, "record_id", ["ingested_at"], extra_aggs=extra)


def vitals_complete(prefix: str = "") -> Column:
    cond = F.lit(True)
    for v in VITALS:
        cond = cond & F.col(prefix + v).isNotNull()
    return cond


def valid_class(label: Column) -> Column:
    return label.isNotNull() & label.isin(*VALID_LABELS)


def label_valid(prefix: str = "") -> Column:
    return valid_class(F.col(prefix + LABEL))


def invalid_reason() -> Column:
    """missing_vital when any vital is null, else bad_label, else NULL (valid)."""
    return (F.when(~vitals_complete(), F.lit("missing_vital"))
            .when(~label_valid(), F.lit("bad_label")))


def curate(current: DataFrame) -> DataFrame:
    """Mark each current version with its quarantine reason (NULL = usable)."""
    return current.withColumn("reason", invalid_reason())


def training_rows(vitals: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Curated training rows: valid current versions, columns unchanged.

    ``columns`` narrows the output; the columns that decide the version and
    validity are always read, the rest are pruned before the shuffle (the
    optimizer cannot prune fields inside the aggregated struct)."""
    keep = list(vitals.columns) if columns is None else list(columns)
    needed = ["record_id", "ingested_at", *VITALS, LABEL]
    read = [c for c in vitals.columns if c in needed or c in keep]
    cur = current_vitals(vitals.select(*read))
    return cur.filter(vitals_complete() & label_valid()).select(*keep)


def repaired(rows: DataFrame) -> DataFrame:
    """Mend values that no body has, and count them in ``n_repairs``.

    A temperature above 50 was entered in Fahrenheit and becomes Celsius; a
    pressure or heart rate of 0 was not measured and becomes null."""
    hot = F.col("BodyTemp") > 50
    zero = {v: F.col(v) == 0 for v in ("SystolicBP", "DiastolicBP", "HeartRate")}
    wrong = [F.coalesce(w.cast("int"), F.lit(0)) for w in (hot, *zero.values())]
    return rows.withColumns({
        "BodyTemp": F.when(hot, (F.col("BodyTemp") - 32) * 5 / 9).otherwise(F.col("BodyTemp")),
        **{v: F.when(~w, F.col(v)) for v, w in zero.items()}, "n_repairs": sum(wrong[1:], wrong[0])})


def quarantine(vitals: DataFrame) -> DataFrame:
    """Records whose current version is unusable, with the reason."""
    cur = curate(current_vitals(vitals, with_versions=True))
    return cur.filter(F.col("reason").isNotNull()).select(
        "record_id", "reason", "ingested_at", "n_versions")


def ingest_report(vitals: DataFrame) -> DataFrame:
    """Counts of one ingestion.  Two aggregation passes over the input: per
    distinct row, then per record; both combine map-side."""
    n_rows = vitals.agg(F.count(F.lit(1)).alias("n_rows"))
    n_distinct = vitals.distinct().agg(F.count(F.lit(1)).alias("n_distinct"))
    per_record = curate(current_vitals(vitals, with_versions=True)).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(F.col("n_versions") > 1).alias("n_corrected"),
        F.count_if(F.col("reason").isNull()).alias("n_curated"),
        F.count_if(F.col("reason") == "missing_vital").alias("n_missing_vital"),
        F.count_if(F.col("reason") == "bad_label").alias("n_bad_label"),
    )
    # Three one-row aggregates; joining on a constant key keeps them one row.
    one = F.lit(1).alias("_one")
    return (n_rows.select("*", one).join(n_distinct.select("*", one), "_one")
            .join(per_record.select("*", one), "_one")
            .select(F.col("n_rows").cast("bigint"),
                    (F.col("n_rows") - F.col("n_distinct")).cast("bigint").alias("n_copies"),
                    F.col("n_records").cast("bigint"), F.col("n_corrected").cast("bigint"),
                    F.col("n_curated").cast("bigint"), F.col("n_missing_vital").cast("bigint"),
                    F.col("n_bad_label").cast("bigint")))


# --- versioned state for upserts ------------------------------------------------
#
# The stored state of curated vitals is two tables: ``current`` (one row per
# record, its latest version) and ``versions`` (distinct (record_id,
# ingested_at) pairs).  Versions are rows, never per-record arrays, so even a
# record delivered millions of times stays spread over tasks and is counted
# by partial aggregation.

def merged_vitals(current: DataFrame | None, new_rows: DataFrame) -> DataFrame:
    """Upsert raw rows: latest ``ingested_at`` wins per record."""
    return current_vitals(new_rows if current is None else current.unionByName(new_rows))


def merged_keys(known: DataFrame | None, new_rows: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct ``columns`` of known and new rows, so a repeated delivery never counts twice."""
    keys = new_rows.select(*columns)
    return (keys if known is None else known.unionByName(keys)).distinct()


def version_counts(versions: DataFrame) -> DataFrame:
    return versions.groupBy("record_id").agg(F.count(F.lit(1)).cast("bigint").alias("n_versions"))


def curated_from_state(current: DataFrame, columns: list[str]) -> DataFrame:
    return current.filter(vitals_complete() & label_valid()).select(*columns)


def quarantine_from_state(current: DataFrame, versions: DataFrame) -> DataFrame:
    bad = curate(current).filter(F.col("reason").isNotNull()).select("record_id", "reason", "ingested_at")
    return bad.join(version_counts(versions), "record_id").select(
        "record_id", "reason", "ingested_at", "n_versions")


# --- outcomes --------------------------------------------------------------------

OUTCOME_COLUMNS = ["outcome_id", "recorded_at", "RiskLevel", "status", "recorded_by"]


def current_outcomes(outcomes: DataFrame) -> DataFrame:
    """One current outcome per request with ``n_versions``, all its rows."""
    keyed = outcomes.filter(F.col("request_id").isNotNull())
    return current_by(keyed, "request_id", ["recorded_at", "outcome_id"], keep=OUTCOME_COLUMNS,
                      extra_aggs={"n_versions": F.count(F.lit(1)).cast("bigint")})


def merged_outcomes(current: DataFrame | None, new_rows: DataFrame) -> DataFrame:
    """Upsert outcome rows: latest ``recorded_at`` (then larger id) wins per request."""
    rows = new_rows.where(F.col("request_id").isNotNull()).select("request_id", *OUTCOME_COLUMNS)
    return current_by(rows if current is None else current.unionByName(rows), "request_id", ["recorded_at", "outcome_id"],
                      keep=OUTCOME_COLUMNS)


def outcomes_from_state(current: DataFrame, ids: DataFrame) -> DataFrame:
    counts = ids.groupBy("request_id").agg(F.count(F.lit(1)).cast("bigint").alias("n_versions"))
    return current.join(counts, "request_id").select("request_id", *OUTCOME_COLUMNS, "n_versions")
