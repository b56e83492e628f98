"""Jobs over logged training runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitalscope.operators import history as hist
from vitalscope.sources.tables import read_table


def history_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Epochs run, best validation accuracy and best epoch per logged run."""
    return hist.history_summary(read_table(spark, tables_dir, "run_epochs"))


def early_stop_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each logged run would stop under the stopping and rate rules."""
    return hist.early_stop_replay(read_table(spark, tables_dir, "run_epochs"))


# --- reference SQL (DuckDB) ------------------------------------------------------

HISTORY_SUMMARY_SQL = """
WITH cur AS (SELECT * FROM run_epochs
             QUALIFY row_number() OVER (PARTITION BY run_id, epoch ORDER BY logged_at DESC) = 1)
SELECT run_id, count(DISTINCT epoch)::INTEGER AS epochs_run, max(val_accuracy) AS max_val_accuracy,
       min(val_loss) AS min_val_loss, arg_min(epoch, (val_loss, epoch))::INTEGER AS best_epoch
FROM cur GROUP BY run_id
"""

# Stopping (patience 12, strict improvement) and rate (patience 6, improvement
# beyond 1e-4, halving to a 1e-6 floor) rules walked epoch by epoch.
EARLY_STOP_REPLAY_SQL = """
WITH RECURSIVE cur AS (
  SELECT * FROM run_epochs QUALIFY row_number() OVER (PARTITION BY run_id, epoch ORDER BY logged_at DESC) = 1),
e AS (SELECT run_id, epoch, CASE WHEN isnan(val_loss) THEN NULL ELSE val_loss END AS loss,
             row_number() OVER (PARTITION BY run_id ORDER BY epoch) AS k,
             first_value(learning_rate) OVER (PARTITION BY run_id ORDER BY epoch) AS lr0
      FROM cur),
walk AS (
  SELECT run_id, k, epoch, s.best, s.wait, s.lr_best, s.lr_wait2 AS lr_wait, s.lr, s.cuts, s.wait >= 12 AS stopped
  FROM (SELECT e.*,
               CASE WHEN loss IS NOT NULL THEN loss ELSE 'inf'::DOUBLE END AS best,
               CASE WHEN loss IS NOT NULL THEN 0 ELSE 1 END AS wait,
               CASE WHEN loss IS NOT NULL AND loss < 'inf'::DOUBLE - 1e-4 THEN loss ELSE 'inf'::DOUBLE END AS lr_best,
               CASE WHEN loss IS NOT NULL THEN 0 ELSE 1 END AS lr_wait2,
               lr0 AS lr, 0 AS cuts
        FROM e WHERE k = 1) s
  UNION ALL
  SELECT n.run_id, n.k, n.epoch, n.best, n.wait, n.lr_best,
         CASE WHEN n.lr_wait_raw >= 6 THEN 0 ELSE n.lr_wait_raw END,
         CASE WHEN n.lr_wait_raw >= 6 AND n.lr > 1e-6 THEN greatest(n.lr * 0.5, 1e-6) ELSE n.lr END,
         CASE WHEN n.lr_wait_raw >= 6 AND n.lr > 1e-6 THEN n.cuts + 1 ELSE n.cuts END,
         n.wait >= 12
  FROM (SELECT e.run_id, e.k, e.epoch,
               CASE WHEN e.loss IS NOT NULL AND e.loss < w.best THEN e.loss ELSE w.best END AS best,
               CASE WHEN e.loss IS NOT NULL AND e.loss < w.best THEN 0 ELSE w.wait + 1 END AS wait,
               CASE WHEN e.loss IS NOT NULL AND e.loss < w.lr_best - 1e-4 THEN e.loss ELSE w.lr_best END AS lr_best,
               CASE WHEN e.loss IS NOT NULL AND e.loss < w.lr_best - 1e-4 THEN 0 ELSE w.lr_wait + 1 END AS lr_wait_raw,
               w.lr, w.cuts
        FROM walk w JOIN e ON e.run_id = w.run_id AND e.k = w.k + 1
        WHERE NOT w.stopped) n),
last AS (SELECT * FROM walk QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY k DESC) = 1),
best AS (SELECT e.run_id, min(e.loss) AS best_val_loss, arg_min(e.epoch, (e.loss, e.epoch)) AS best_epoch
         FROM e JOIN last l ON l.run_id = e.run_id AND e.k <= l.k WHERE e.loss IS NOT NULL GROUP BY 1)
SELECT l.run_id, l.epoch::INTEGER AS stop_epoch, l.stopped, b.best_epoch::INTEGER AS best_epoch, b.best_val_loss,
       l.cuts::INTEGER AS n_lr_cuts, l.lr AS final_lr
FROM last l LEFT JOIN best b USING (run_id)
"""
