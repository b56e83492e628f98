"""Training entry point: split, scale, weight, train, evaluate, store."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalscope.functions.arrays import argmax, clipped_log_loss
from vitalscope.operators import evaluate as ev
from vitalscope.operators import prepare as prep
from vitalscope.operators.profile import class_weights, split_summary
from vitalscope.operators.score import predict_proba
from vitalscope.operators.train import HISTORY_SCHEMA, TrainConfig, TrainResult, n_parameters, train_network
from vitalscope.functions import mlp, network
from vitalscope.functions.keyed import uniform
from vitalscope.plans.common import training_rows
from vitalscope.sources import model_store as store
from vitalscope.sources.storage import output_path, path_exists, step_tables, write_table
from vitalscope.sources.tables import LABEL, VITALS

TRAINED_VERSION = "trained"
RESULT_SCHEMA = ("n_train bigint, n_validation bigint, n_test bigint, epochs_run int, "
                 "best_val_accuracy double, test_loss double, test_accuracy double, n_params int")


def fit_model(spark: SparkSession, split: DataFrame, folder: str, config: TrainConfig, at_once: int = 1) -> TrainResult:
    """Fit scaler, class weights and network on the train rows of ``split``
    (record_id, vitals, RiskLevel, split), stopped by its validation rows, and
    store all three with the history in ``folder``.  ``at_once`` models are being fitted."""
    train = split.filter(F.col("split") == "train")
    scaler_df = prep.fit_scaler(train, VITALS)
    scaler = prep.scaler_to_dict(scaler_df)
    store.write_scaler_json(store.scaler_document(scaler_df), f"{folder}/scaler_json")
    weights = class_weights(train, LABEL)
    write_table(weights, f"{folder}/class_weights")
    w_map = {r[LABEL]: r["weight"] for r in weights.collect()}
    w_col = F.element_at(F.create_map(*[x for k, v in sorted(w_map.items()) for x in (F.lit(k), F.lit(v))]),
                         F.col(LABEL))

    z = prep.apply_scaler(split, scaler, as_float32=True, prefix="z_")
    zf = ["z_" + f for f in VITALS]
    train_z = z.filter(F.col("split") == "train").select(
        "record_id", *zf, F.col(LABEL).alias("label"), w_col.alias("weight"))
    val_z = z.filter(F.col("split") == "validation").select(*zf, F.col(LABEL).alias("label"))
    result = train_network(spark, train_z, val_z, zf, config, f"{folder}/epochs", at_once=at_once)

    history = spark.createDataFrame(
        [(h["epoch"], h["loss"], h["accuracy"], h["val_loss"], h["val_accuracy"], h["learning_rate"])
         for h in result.history], HISTORY_SCHEMA)
    write_table(history, f"{folder}/history")
    weights_df = store.network_frame(spark, result.params, TRAINED_VERSION)
    scaler_row = spark.createDataFrame(
        [(TRAINED_VERSION, scaler["mean"], scaler["scale"], scaler["feature_names"], store.SCALER_NOTE)],
        "model_version string, mean array<double>, scale array<double>, feature_names array<string>, note string")
    store.save_model(weights_df, scaler_row, f"{folder}/model")
    return result


def load_model(spark: SparkSession, folder: str) -> tuple[dict, dict]:
    """Network and scaler that ``fit_model`` stored in ``folder``."""
    weights, scaler = store.read_model(spark, f"{folder}/model")
    return (network.params_from_rows(store.weights_rows(weights, TRAINED_VERSION)),
            store.scaler_from_row(scaler.first()))


def current_model(spark: SparkSession, tables_dir: str, config: TrainConfig | None = None) -> str:
    """Folder of the completed training run on the current rows, trained
    first when there is none."""
    return _trained(spark, tables_dir, config or TrainConfig(), again=False)


def split_of(spark: SparkSession, folder: str) -> DataFrame:
    """The rows that the training run in ``folder`` split: record_id, vitals, RiskLevel and split."""
    return spark.read.parquet(f"{folder}/split")


def train_risk_model(spark: SparkSession, tables_dir: str, config: TrainConfig | None = None) -> DataFrame:
    """Split the curated rows, fit the scaler on train rows, weight classes,
    train the network with the stopping rules, evaluate on test rows and
    store model, scaler, history, split sizes, class weights and grade.

    Everything is stored under a fingerprint of the curated rows and the
    configuration: an interrupted run resumes from its last stored epoch, and
    changed rows or settings train anew."""
    folder = _trained(spark, tables_dir, config or TrainConfig(), again=True)
    return spark.read.schema(RESULT_SCHEMA).parquet(f"{folder}/summary")


def _trained(spark: SparkSession, tables_dir: str, config: TrainConfig, again: bool) -> str:
    """Folder of the run on the current rows.  A completed run is left as it is unless ``again`` is set."""
    with step_tables(spark) as step:
        # The curated rows feed the fingerprint, the class counts, the rank buckets and the split.
        curated = step(training_rows(spark, tables_dir, ["record_id", *VITALS, LABEL]).withColumn("draw", uniform("split", "record_id")))
        folder = run_folder(spark, tables_dir, curated.drop("draw"), config)
        is_split = path_exists(spark, f"{folder}/split/_SUCCESS")
        if not is_split:
            write_table(prep.stratified_split(curated, "record_id", LABEL, draw="draw"), f"{folder}/split")
        if again or not is_split or not path_exists(spark, f"{folder}/summary/_SUCCESS"):
            _train(spark, folder, config)
    return folder


def _train(spark: SparkSession, base: str, config: TrainConfig) -> None:
    """Train on the split stored in ``base``, evaluate on its test rows and store the results there."""
    split = split_of(spark, base)
    sizes = split_summary(split)
    write_table(sizes, f"{base}/split_summary")
    result = fit_model(spark, split, base, config)
    scaler = load_model(spark, base)[1]

    test = split.filter(F.col("split") == "test")
    scored = predict_proba(test, result.params, scaler)
    m = scored.agg(
        F.avg(clipped_log_loss(F.col("probability"), F.col(LABEL))).alias("ce"),
        F.avg((argmax(F.col("probability")) == F.col(LABEL)).cast("double")).alias("acc")).first()
    test_loss = m["ce"] + mlp.l2_penalty(result.params, config.l2)
    counts = {r["split"]: r["n"] for r in sizes.collect()}
    best_val_acc = max((h["val_accuracy"] for h in result.history), default=None)
    row = [(counts.get("train", 0), counts.get("validation", 0), counts.get("test", 0), result.epochs_run,
            best_val_acc, float(test_loss), m["acc"], n_parameters(result.params))]
    out = spark.createDataFrame(row, RESULT_SCHEMA)
    write_table(out.select("test_accuracy", ev.grade(F.col("test_accuracy")).alias("grade")), f"{base}/grade")
    write_table(out, f"{base}/summary")


def run_folder(spark: SparkSession, tables_dir: str, curated: DataFrame, config: TrainConfig) -> str:
    """Output folder of the run on exactly these rows and settings."""
    rows = curated.select(F.xxhash64(*curated.columns).cast("decimal(38,0)").alias("h")).agg(
        F.count(F.lit(1)), F.sum("h")).first()
    key = hashlib.sha256(repr((tuple(rows), config)).encode()).hexdigest()[:16]
    return output_path(spark, tables_dir, "training", key)


def training_history(spark: SparkSession, tables_dir: str, config: TrainConfig | None = None) -> DataFrame:
    """Per-epoch history of the training run on the current rows (training
    first when no completed run on them is stored)."""
    folder = current_model(spark, tables_dir, config)
    return spark.read.schema(HISTORY_SCHEMA).parquet(f"{folder}/history").orderBy("epoch")
