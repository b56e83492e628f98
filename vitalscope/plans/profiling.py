"""Profiling jobs: the tables behind the usual dataset charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalscope.plans import reference_sql as rs
from vitalscope.operators import profile as prof
from vitalscope.plans.common import current_records, training_rows
from vitalscope.plans.curation import table_shape
from vitalscope.sources.storage import output_path, saved, write_table
from vitalscope.sources.tables import LABEL, VITALS, read_table

CORRELATION_COLUMNS = VITALS + [LABEL]


def describe_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of each vital over the
    current version of every record, rounded to 2 decimals."""
    return prof.describe(saved(current_records(spark, tables_dir, VITALS), "current-vitals"), VITALS)


def approx_describe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """describe_features with approximate quartiles, for very large tables."""
    return prof.describe(current_records(spark, tables_dir, VITALS), VITALS, exact=False)


def _values_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = saved(training_rows(spark, tables_dir, [*VITALS, LABEL]), "training-rows")
    return prof.long_values(rows, [LABEL], VITALS)


def box_stats_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartiles, whiskers and outliers of each vital within each class."""
    return prof.box_stats(_values_by_class(spark, tables_dir), [LABEL, "feature"], exact=True)


def approx_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """box_stats_by_class with quartiles over values rounded to 3 decimals."""
    return prof.box_stats(_values_by_class(spark, tables_dir), [LABEL, "feature"], exact=False)


def density_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaussian kernel density of each vital within each class, 100 points."""
    return prof.kernel_density(_values_by_class(spark, tables_dir), [LABEL, "feature"])


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson r among the vitals and the label, lower triangle with diagonal."""
    return prof.correlation_lower(training_rows(spark, tables_dir, CORRELATION_COLUMNS), CORRELATION_COLUMNS)


def class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows per risk class with names and shares, empty classes included."""
    counts = training_rows(spark, tables_dir, [LABEL]).groupBy(LABEL).agg(F.count(F.lit(1)).alias("n"))
    levels = read_table(spark, tables_dir, "risk_levels")
    w = Window.partitionBy()  # over the class dictionary only
    return (levels.join(counts, LABEL, "left")
            .select(LABEL, "class_name", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))
            .withColumn("share", F.try_divide(F.col("n").cast("double"), F.sum("n").over(w)))
            .orderBy(LABEL))


def class_counts_by_facility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class mix of training rows per facility, facilities without rows included.

    Counting happens before the join (map-side combine), so the hot referral
    facility is one partial row per task, not a skewed join key."""
    per = training_rows(spark, tables_dir, ["facility_id", LABEL]).groupBy("facility_id").agg(
        F.count_if(F.col(LABEL) == 0).alias("n_low"), F.count_if(F.col(LABEL) == 1).alias("n_moderate"),
        F.count_if(F.col(LABEL) == 2).alias("n_high"))
    fac = read_table(spark, tables_dir, "facilities").select("facility_id", "facility_name", "level")
    out = fac.join(per, "facility_id", "left")
    cols = {c: F.coalesce(c, F.lit(0)).cast("bigint") for c in ("n_low", "n_moderate", "n_high")}
    return out.withColumns(cols).withColumn(
        "n_total", (F.col("n_low") + F.col("n_moderate") + F.col("n_high")).cast("bigint"))


def normalized_district(c):
    """Trimmed, inner white space collapsed, lower-cased; empty -> NULL."""
    d = F.lower(F.trim(F.regexp_replace(c, r"\s+", " ")))
    return F.when(d != "", d)


def risk_mix_by_district_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly class counts and shares per patient home district.

    Readings are counted per (patient, month, class) before the join, so a
    patient with very many readings is one row per month and class by the
    time it meets the patients table."""
    rows = training_rows(spark, tables_dir, ["patient_id", "measured_at", LABEL])
    per_patient = rows.groupBy("patient_id", F.trunc(F.to_date("measured_at"), "month").alias("month"), LABEL) \
        .agg(F.count(F.lit(1)).alias("n"))
    patients = read_table(spark, tables_dir, "patients").select(
        "patient_id", normalized_district(F.col("district")).alias("district"))
    joined = per_patient.join(patients, "patient_id", "left")
    counts = joined.groupBy("district", "month", LABEL).agg(F.sum("n").alias("n"))
    w = Window.partitionBy("district", "month")  # over the aggregated cells
    return counts.select("district", "month", LABEL, F.col("n").cast("bigint"),
                         (F.col("n") / F.sum("n").over(w)).alias("share"))


def profile_vitals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profiling stage: writes class counts, box statistics, densities,
    correlations and the table shape, and returns the feature summary."""
    for name, job in [("class_counts", class_counts), ("box_stats_by_class", box_stats_by_class),
                      ("density_by_class", density_by_class), ("correlation_matrix", correlation_matrix),
                      ("table_shape", table_shape)]:
        write_table(job(spark, tables_dir), output_path(spark, tables_dir, "profile", name))
    return describe_features(spark, tables_dir)


# --- reference SQL (DuckDB) ------------------------------------------------------

def _r2(x: str) -> str:
    return f"floor(({x}) * 100 + 0.5) / 100"


DESCRIBE_FEATURES_SQL = f"WITH {rs.CURATED_CTES} " + " UNION ALL ".join(
    f"SELECT '{v}' AS feature, {i}::INTEGER AS position, count({v})::BIGINT AS count, "
    f"{_r2(f'avg({v}::DOUBLE)')} AS mean, {_r2(f'stddev_samp({v}::DOUBLE)')} AS std, "
    f"{_r2(f'min({v}::DOUBLE)')} AS min, {_r2(f'quantile_cont({v}::DOUBLE, 0.25)')} AS q25, "
    f"{_r2(f'quantile_cont({v}::DOUBLE, 0.5)')} AS q50, {_r2(f'quantile_cont({v}::DOUBLE, 0.75)')} AS q75, "
    f"{_r2(f'max({v}::DOUBLE)')} AS max FROM cur"
    for i, v in enumerate(VITALS))

_VALUES = f"""{rs.CURATED_CTES},
vals AS (
  SELECT RiskLevel, feature, value FROM (
    UNPIVOT (SELECT RiskLevel, {', '.join(f'{v}::DOUBLE AS {v}' for v in VITALS)} FROM train_rows)
    ON {', '.join(VITALS)} INTO NAME feature VALUE value))
"""

BOX_STATS_BY_CLASS_SQL = f"WITH {_VALUES} {rs.box_sql('vals', ['RiskLevel', 'feature'])}"

DENSITY_BY_CLASS_SQL = f"""
WITH {_VALUES},
st AS (SELECT RiskLevel, feature, count(*) AS n, stddev_samp(value) AS sd, min(value) AS vmin, max(value) AS vmax
       FROM vals GROUP BY ALL HAVING count(*) > 1 AND stddev_samp(value) > 0),
bw AS (SELECT *, pow(n::DOUBLE, -0.2) * sd AS h FROM st),
grid AS (SELECT bw.*, g.i AS grid_index, (vmin - 2 * h) + g.i * ((vmax + 2 * h) - (vmin - 2 * h)) / 99.0 AS x
         FROM bw, range(100) g(i))
SELECT grid.RiskLevel, grid.feature, grid.grid_index::INTEGER AS grid_index, grid.x,
       sum(exp(-pow((grid.x - v.value) / grid.h, 2) / 2)) / (grid.n * grid.h * sqrt(2 * pi())) AS density
FROM grid JOIN vals v ON v.RiskLevel = grid.RiskLevel AND v.feature = grid.feature
GROUP BY grid.RiskLevel, grid.feature, grid.grid_index, grid.x, grid.n, grid.h
"""


def _corr_cell(a: int, b: int) -> str:
    x, y = CORRELATION_COLUMNS[a], CORRELATION_COLUMNS[b]
    if a == b:
        r = f"CASE WHEN stddev_pop({x}::DOUBLE) > 0 THEN 1.0 END"
    else:
        r = (f"CASE WHEN stddev_pop({x}::DOUBLE) > 0 AND stddev_pop({y}::DOUBLE) > 0 THEN "
             f"covar_pop({x}::DOUBLE, {y}::DOUBLE) / (stddev_pop({x}::DOUBLE) * stddev_pop({y}::DOUBLE)) END")
    return (f"SELECT '{x}' AS row_var, '{y}' AS col_var, {a}::INTEGER AS row_index, {b}::INTEGER AS col_index, "
            f"{r} AS r FROM train_rows")


CORRELATION_MATRIX_SQL = f"WITH {rs.CURATED_CTES} " + " UNION ALL ".join(
    _corr_cell(a, b) for a in range(len(CORRELATION_COLUMNS)) for b in range(a + 1))

CLASS_COUNTS_SQL = f"""
WITH {rs.CURATED_CTES}, c AS (SELECT RiskLevel, count(*) AS n FROM train_rows GROUP BY 1)
SELECT r.RiskLevel, r.class_name, coalesce(c.n, 0)::BIGINT AS n, coalesce(c.n, 0) / sum(c.n) OVER () AS share
FROM risk_levels r LEFT JOIN c USING (RiskLevel) ORDER BY r.RiskLevel
"""

CLASS_COUNTS_BY_FACILITY_SQL = f"""
WITH {rs.CURATED_CTES},
c AS (SELECT facility_id, count(*) FILTER (WHERE RiskLevel = 0) AS n_low,
             count(*) FILTER (WHERE RiskLevel = 1) AS n_moderate, count(*) FILTER (WHERE RiskLevel = 2) AS n_high
      FROM train_rows GROUP BY 1)
SELECT f.facility_id, f.facility_name, f.level, coalesce(n_low, 0)::BIGINT AS n_low,
       coalesce(n_moderate, 0)::BIGINT AS n_moderate, coalesce(n_high, 0)::BIGINT AS n_high,
       (coalesce(n_low, 0) + coalesce(n_moderate, 0) + coalesce(n_high, 0))::BIGINT AS n_total
FROM facilities f LEFT JOIN c USING (facility_id)
"""

RISK_MIX_BY_DISTRICT_MONTH_SQL = f"""
WITH {rs.CURATED_CTES},
pd AS (SELECT patient_id, nullif(lower(trim(regexp_replace(district, '\\s+', ' ', 'g'))), '') AS district FROM patients),
c AS (SELECT pd.district, date_trunc('month', t.measured_at)::DATE AS month, t.RiskLevel, count(*) AS n
      FROM train_rows t LEFT JOIN pd USING (patient_id) GROUP BY ALL)
SELECT district, month, RiskLevel, n::BIGINT AS n, n / sum(n) OVER (PARTITION BY district, month) AS share FROM c
"""
