"""Shared fragments of the reference SQL (DuckDB dialect) that state what
several jobs return.  Each job module keeps its own complete statement as a
top-level ``*_SQL`` constant built from these fragments; tests run them in
DuckDB over the same Parquet tables (registered as views under their names)
and compare the results with the Spark jobs."""

from __future__ import annotations


def u_sql(tag_sql: str, key_sql: str, seed: int = 42) -> str:
    """Keyed uniform draw: md5('<seed>:<tag>:<key>'), 13 hex digits / 2^52."""
    return (f"(('0x' || substr(md5('{seed}:' || {tag_sql} || ':' || CAST({key_sql} AS VARCHAR)), 1, 13))"
            f"::BIGINT / 4503599627370496.0)")


VITAL_COLUMNS = "Age, SystolicBP, DiastolicBP, BloodGlucose, BodyTemp, HeartRate"
ALL_VITALS_PRESENT = ("Age IS NOT NULL AND SystolicBP IS NOT NULL AND DiastolicBP IS NOT NULL AND "
                      "BloodGlucose IS NOT NULL AND BodyTemp IS NOT NULL AND HeartRate IS NOT NULL")

# Raw vitals with NaN read as NULL, each record's current version, the
# curated training rows, and their stratified 70/10/20 split.
CURATED_CTES = f"""
raw AS (
  SELECT * REPLACE (CASE WHEN isnan(BloodGlucose) THEN NULL ELSE BloodGlucose END AS BloodGlucose,
                    CASE WHEN isnan(BodyTemp) THEN NULL ELSE BodyTemp END AS BodyTemp)
  FROM vitals),
cur AS (
  SELECT * FROM raw
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY ingested_at DESC) = 1),
train_rows AS (
  SELECT * FROM cur WHERE {ALL_VITALS_PRESENT} AND RiskLevel IN (0, 1, 2))
"""


def split_ctes(rows: str, key: str, label: str, tag: str = "split") -> str:
    """CTEs ending in ``split_rows`` (all columns of ``rows`` plus split)."""
    return f"""
sc AS (SELECT {label} AS c, count(*)::BIGINT AS n_c FROM {rows} GROUP BY 1),
st AS (SELECT sum(n_c)::BIGINT AS n, ((sum(n_c) + 4) // 5)::BIGINT AS t_total FROM sc),
tq0 AS (SELECT c, n_c, (t_total * n_c) // n AS fl, (t_total * n_c) % n AS rem, t_total, n FROM sc, st),
tq AS (SELECT c, n_c, n, t_total,
         fl + CASE WHEN row_number() OVER (ORDER BY rem DESC, c) <= t_total - sum(fl) OVER () THEN 1 ELSE 0 END AS t_c
       FROM tq0),
vq0 AS (SELECT c, t_c, n_c - t_c AS m_c, n - t_total AS m, ((n - t_total + 7) // 8)::BIGINT AS v_total FROM tq),
vq1 AS (SELECT c, t_c, (v_total * m_c) // m AS fl, (v_total * m_c) % m AS rem, v_total FROM vq0),
quota AS (SELECT c, t_c,
            fl + CASE WHEN row_number() OVER (ORDER BY rem DESC, c) <= v_total - sum(fl) OVER () THEN 1 ELSE 0 END AS v_c
          FROM vq1),
ranked AS (SELECT r.*, row_number() OVER (PARTITION BY {label} ORDER BY {u_sql(repr(tag), key)}, {key}) - 1 AS _rk
           FROM {rows} r),
split_rows AS (
  SELECT ranked.* EXCLUDE (_rk),
         CASE WHEN _rk < q.t_c THEN 'test' WHEN _rk < q.t_c + q.v_c THEN 'validation' ELSE 'train' END AS split
  FROM ranked JOIN quota q ON ranked.{label} = q.c)
"""


# Field predictions (copies once, non-null probability) joined with each
# request's current confirmed class.
FIELD_SCORED_CTES = """
preds AS (
  SELECT request_id, model_version, arg_min(probability, logged_at) AS probability
  FROM app_predictions WHERE probability IS NOT NULL GROUP BY 1, 2),
cur_out AS (
  SELECT request_id, RiskLevel FROM outcomes WHERE request_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY recorded_at DESC, outcome_id DESC) = 1),
scored AS (
  SELECT p.request_id, p.model_version, o.RiskLevel::INTEGER AS label, p.probability,
         (list_position(p.probability, list_max(p.probability)) - 1)::INTEGER AS prediction,
         list_max(p.probability) AS confidence
  FROM preds p JOIN cur_out o USING (request_id)
  WHERE o.RiskLevel IN (0, 1, 2))
"""


def group_prefix(group: list[str]) -> str:
    return "".join(f"{c}, " for c in group)


def confusion_sql(scored: str, group: list[str]) -> str:
    """CTE ``conf``: every (group, label, prediction) cell, zeros included."""
    gp = group_prefix(group)
    groups = f"(SELECT DISTINCT {', '.join(group)} FROM {scored})" if group else "(SELECT 1 AS _one)"
    using = ", ".join([*group, "label", "prediction"])
    return f"""
cells AS (SELECT {gp}label, prediction, count(*)::BIGINT AS n FROM {scored} GROUP BY ALL),
conf AS (
  SELECT {gp}g.label::INTEGER AS label, g.prediction::INTEGER AS prediction, coalesce(cells.n, 0)::BIGINT AS n
  FROM (SELECT * FROM {groups}, range(3) a(label), range(3) b(prediction)) g
  LEFT JOIN cells USING ({using}))
"""


def report_sql(group: list[str]) -> str:
    """SELECT of the per-class report over CTE ``conf`` (names from risk_levels)."""
    gp = group_prefix(group)
    using = ", ".join([*group, "k"])
    gb = f"GROUP BY {', '.join(group)}" if group else ""
    return f"""
, s AS (SELECT {gp}label AS k, sum(n) FILTER (WHERE label = prediction) AS tp, sum(n) AS support
        FROM conf GROUP BY ALL),
p AS (SELECT {gp}prediction AS k, sum(n) AS pred FROM conf GROUP BY ALL),
per0 AS (SELECT *, coalesce(tp::DOUBLE / nullif(pred, 0), 0) AS precision,
                   coalesce(tp::DOUBLE / nullif(support, 0), 0) AS recall
         FROM s JOIN p USING ({using})),
per AS (SELECT *, coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1 FROM per0),
tot AS (SELECT {gp}sum(support) AS n, sum(tp) AS n_correct, avg(precision) AS mp, avg(recall) AS mr,
               avg(f1) AS mf, sum(precision * support) AS wp, sum(recall * support) AS wr,
               sum(f1 * support) AS wf
        FROM per {gb})
SELECT {gp}r.class_name AS "row", precision, recall, f1, support::BIGINT AS support
FROM per JOIN risk_levels r ON r.RiskLevel = per.k
UNION ALL
SELECT {gp}'accuracy', NULL::DOUBLE, NULL::DOUBLE, coalesce(n_correct::DOUBLE / nullif(n, 0), 0), n::BIGINT FROM tot
UNION ALL
SELECT {gp}'macro avg', mp, mr, mf, n::BIGINT FROM tot
UNION ALL
SELECT {gp}'weighted avg', coalesce(wp / nullif(n, 0), 0), coalesce(wr / nullif(n, 0), 0),
       coalesce(wf / nullif(n, 0), 0), n::BIGINT FROM tot
"""


def box_sql(values: str, group: list[str]) -> str:
    """SELECT of box statistics over ``values(group..., value)``."""
    g = ", ".join(group)
    on = " AND ".join(f"v.{c} = b.{c}" for c in group)
    return f"""
, boxes AS (
  SELECT {g}, count(*)::BIGINT AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
         quantile_cont(value, 0.75) AS q3
  FROM {values} GROUP BY ALL),
fences AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM boxes),
reach AS (
  SELECT {", ".join(f"b.{c}" for c in group)}, min(v.value) FILTER (WHERE v.value >= b.lo) AS wl,
         max(v.value) FILTER (WHERE v.value <= b.hi) AS wh,
         count(*) FILTER (WHERE v.value < b.lo OR v.value > b.hi) AS n_out
  FROM {values} v JOIN fences b ON {on} GROUP BY ALL)
SELECT {", ".join(f"b.{c}" for c in group)}, b.n, b.q1, b.median, b.q3, least(r.wl, b.q1) AS whisker_low,
       greatest(r.wh, b.q3) AS whisker_high, r.n_out::BIGINT AS n_outliers
FROM boxes b JOIN reach r USING ({g})
"""


def forward_sql(inputs: str, key: str, version: str, quantized: bool = False) -> str:
    """CTEs ending in ``prob(<key>, probability)``: the stored network of
    ``version`` applied to ``inputs(<key>, feature, x)`` (raw vitals, one
    row per feature; null stands for the mean), following the layer order and scaling of the scoring
    jobs.  With ``quantized`` each kernel is rounded per output unit to
    127 levels of its largest absolute weight."""
    if quantized:
        weights = f"""
w0 AS (SELECT * FROM model_weights WHERE model_version = '{version}'),
qs AS (SELECT layer, j, max(abs(value)) / 127 AS s FROM w0 WHERE tensor = 'kernel' GROUP BY ALL),
w AS (SELECT w0.model_version, w0.layer, w0.tensor, w0.i, w0.j,
             CASE WHEN w0.tensor = 'kernel' AND qs.s > 0
                  THEN sign(w0.value / qs.s) * floor(abs(w0.value / qs.s) + 0.5) * qs.s
                  ELSE w0.value END AS value
      FROM w0 LEFT JOIN qs ON qs.layer = w0.layer AND qs.j = w0.j AND w0.tensor = 'kernel')"""
    else:
        weights = f"w AS (SELECT * FROM model_weights WHERE model_version = '{version}')"
    return f"""
sp AS (SELECT * FROM scaler_params WHERE model_version = '{version}'),
{weights},
zx AS (SELECT f.{key}, list_position(sp.feature_names, f.feature) - 1 AS i,
              coalesce((f.x::FLOAT::DOUBLE - sp.mean[list_position(sp.feature_names, f.feature)])
                / sp.scale[list_position(sp.feature_names, f.feature)], 0) AS z
       FROM {inputs} f, sp),
h1 AS (SELECT zx.{key}, k.j, greatest(sum(zx.z * k.value) + any_value(b.value), 0) AS h
       FROM zx JOIN w k ON k.layer = 0 AND k.tensor = 'kernel' AND k.i = zx.i
       JOIN w b ON b.layer = 0 AND b.tensor = 'bias' AND b.j = k.j GROUP BY ALL),
bn AS (SELECT h1.{key}, h1.j, g.value * (h1.h - mm.value) / sqrt(mv.value + 0.001) + be.value AS h
       FROM h1 JOIN w g ON g.layer = 1 AND g.tensor = 'gamma' AND g.j = h1.j
       JOIN w be ON be.layer = 1 AND be.tensor = 'beta' AND be.j = h1.j
       JOIN w mm ON mm.layer = 1 AND mm.tensor = 'moving_mean' AND mm.j = h1.j
       JOIN w mv ON mv.layer = 1 AND mv.tensor = 'moving_variance' AND mv.j = h1.j),
h2 AS (SELECT bn.{key}, k.j, greatest(sum(bn.h * k.value) + any_value(b.value), 0) AS h
       FROM bn JOIN w k ON k.layer = 2 AND k.tensor = 'kernel' AND k.i = bn.j
       JOIN w b ON b.layer = 2 AND b.tensor = 'bias' AND b.j = k.j GROUP BY ALL),
lg AS (SELECT h2.{key}, k.j, sum(h2.h * k.value) + any_value(b.value) AS logit
       FROM h2 JOIN w k ON k.layer = 3 AND k.tensor = 'kernel' AND k.i = h2.j
       JOIN w b ON b.layer = 3 AND b.tensor = 'bias' AND b.j = k.j GROUP BY ALL),
ex AS (SELECT {key}, j, exp(logit - max(logit) OVER (PARTITION BY {key})) AS e FROM lg),
prob AS (SELECT {key}, list(e / tot ORDER BY j) AS probability
         FROM (SELECT *, sum(e) OVER (PARTITION BY {key}) AS tot FROM ex) GROUP BY {key})
"""


def long_vitals(rows: str, key: str) -> str:
    """SELECT of (key, feature, x) from a table with the six vital columns."""
    return (f"SELECT {key}, feature, x FROM (UNPIVOT (SELECT {key}, "
            + ", ".join(f"{v}::DOUBLE AS {v}" for v in VITAL_COLUMNS.split(", "))
            + f" FROM {rows}) ON {VITAL_COLUMNS} INTO NAME feature VALUE x)")


ARGMAX_SQL = "(list_position(probability, list_max(probability)) - 1)::INTEGER"
