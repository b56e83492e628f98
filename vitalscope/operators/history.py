"""Training-log analysis: current epoch rows, run summaries, rule replay."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalscope.functions import schedule, ship_by_value

REPLAY_SCHEMA = ("run_id bigint, stop_epoch int, stopped boolean, best_epoch int, best_val_loss double, "
                 "n_lr_cuts int, final_lr double")


def current_epochs(log: DataFrame) -> DataFrame:
    """Per (run, epoch) the row with the latest ``logged_at`` (resumed runs log
    some epochs twice)."""
    cols = [c for c in log.columns if c not in ("run_id", "epoch")]
    return (log.groupBy("run_id", "epoch")
            .agg(F.max_by(F.struct(*cols), F.col("logged_at")).alias("_c"))
            .select("run_id", "epoch", "_c.*"))


def history_summary(log: DataFrame) -> DataFrame:
    """Epochs run, best validation accuracy and the first epoch with the
    lowest validation loss, per run; one partial aggregate."""
    cur = current_epochs(log)
    best = F.min(F.when(F.col("val_loss").isNotNull(), F.struct("val_loss", "epoch")))
    return cur.groupBy("run_id").agg(
        F.count_distinct("epoch").cast("int").alias("epochs_run"),
        F.max("val_accuracy").alias("max_val_accuracy"),
        F.min("val_loss").alias("min_val_loss"),
        best["epoch"].cast("int").alias("best_epoch"))


def early_stop_replay(log: DataFrame) -> DataFrame:
    """Replay the stopping and rate rules on each run's logged losses.

    The rules are sequential with resetting counters, which windows cannot
    express, so each run (one group of at most a few hundred epochs) is
    replayed in a grouped pandas task; runs spread over the cluster."""
    ship_by_value(schedule)
    cur = current_epochs(log).select("run_id", "epoch", "val_loss", "learning_rate")
    return cur.groupBy("run_id").applyInPandas(schedule.replay_run, REPLAY_SCHEMA)
