"""Loading, storing and reloading networks and scalers.

A network is a long table ``(model_version, layer, tensor, i, j, value)``; a
scaler is one row of arrays ``(mean, scale, feature_names, note)``.  Both are
tiny and of a size fixed by the architecture, so they are checked and then
collected to the driver to build UDF closures and literal expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalscope.functions import network
from vitalscope.sources.tables import read_table, schema_of

DEFAULT_VERSION = "mh-2026.07"
# Upper bound on stored parameters per network; guards every collect.
MAX_PARAMS = 1_000_000
SCALER_NOTE = "Apply: z = (x - mean[i]) / scale[i] for each feature i"


def weights_rows(weights: DataFrame, version: str) -> list:
    rows = (weights.filter(F.col("model_version") == version)
            .select("layer", "tensor", "i", "j", "value").limit(MAX_PARAMS + 1).collect())
    if len(rows) > MAX_PARAMS:
        raise ValueError(f"network {version} has more than {MAX_PARAMS} parameters")
    if not rows:
        raise ValueError(f"no weights stored for model version {version}")
    return rows


def load_network(spark: SparkSession, tables_dir: str, version: str = DEFAULT_VERSION) -> dict:
    return network.params_from_rows(weights_rows(read_table(spark, tables_dir, "model_weights"), version))


def model_versions(spark: SparkSession, tables_dir: str) -> list[str]:
    rows = read_table(spark, tables_dir, "model_weights").select("model_version").distinct().collect()
    return sorted(r[0] for r in rows)


def scaler_from_row(row) -> dict:
    return {"feature_names": list(row["feature_names"]), "mean": list(row["mean"]),
            "scale": list(row["scale"])}


def load_scaler(spark: SparkSession, tables_dir: str, version: str = DEFAULT_VERSION) -> dict:
    rows = read_table(spark, tables_dir, "scaler_params").filter(
        F.col("model_version") == version).limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"expected one scaler row for {version}, found {len(rows)}")
    return scaler_from_row(rows[0])


def network_frame(spark: SparkSession, params: dict, version: str) -> DataFrame:
    rows = [(version, *r) for r in network.params_to_rows(params)]
    return spark.createDataFrame(rows, schema_of("model_weights"))


def save_model(weights: DataFrame, scaler_row: DataFrame, path: str) -> None:
    """Store a network (long weight rows) and its scaler row under ``path``."""
    weights.write.mode("overwrite").parquet(f"{path}/weights")
    scaler_row.write.mode("overwrite").parquet(f"{path}/scaler")


def read_model(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    return (spark.read.schema(schema_of("model_weights")).parquet(f"{path}/weights"),
            spark.read.schema(schema_of("scaler_params")).parquet(f"{path}/scaler"))


def scaler_document(scaler: DataFrame) -> DataFrame:
    """One row (mean, scale, feature_names, note) from a long scaler table
    ``(feature, position, mean, scale)``: arrays in position order."""
    agg = scaler.agg(F.sort_array(F.collect_list(F.struct("position", "mean", "scale", "feature")))
                     .alias("s"))
    return agg.select(F.transform("s", lambda x: x["mean"]).alias("mean"),
                      F.transform("s", lambda x: x["scale"]).alias("scale"),
                      F.transform("s", lambda x: x["feature"]).alias("feature_names"),
                      F.lit(SCALER_NOTE).alias("note"))


SCALER_JSON_SCHEMA = "mean ARRAY<DOUBLE>, scale ARRAY<DOUBLE>, feature_names ARRAY<STRING>, note STRING"


def write_scaler_json(document: DataFrame, path: str) -> None:
    """Write the scaler as one JSON object (a one-row text file)."""
    document.select(F.to_json(F.struct("mean", "scale", "feature_names", "note")).alias("value")) \
        .coalesce(1).write.mode("overwrite").text(path)


def read_scaler_json(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SCALER_JSON_SCHEMA).json(path)
