"""Scoring with a stored network.

Scaling is literal column arithmetic (JVM side); only the matrix products run
in Python, in an Arrow-batched pandas UDF whose closure carries the network
(931 numbers, a bounded size).  Scoring is a narrow map: no shuffle.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType, StructField, StructType

from vitalscope.functions import network, ship_by_value
from vitalscope.operators.prepare import apply_scaler
from vitalscope.sources.tables import VITALS


def network_udf(params: dict, n_classes: int = 3):
    """Pandas UDF: scaled feature columns -> struct of class probabilities."""
    ship_by_value(network)
    names = [f"p{k}" for k in range(n_classes)]
    schema = StructType([StructField(n, DoubleType()) for n in names])
    weights = {k: np.asarray(v, dtype=np.float64) for k, v in params.items()}

    @pandas_udf(schema)
    def score(*cols: pd.Series) -> pd.DataFrame:
        z = np.column_stack([c.to_numpy(dtype=np.float64, na_value=np.nan) for c in cols])
        return pd.DataFrame(network.forward(z, weights), columns=names)

    return score


def probability_column(params: dict, inputs: list[Column], n_classes: int = 3) -> Column:
    s = network_udf(params, n_classes)(*inputs)
    return F.array(*[s[f"p{k}"] for k in range(n_classes)])


def predict_proba(df: DataFrame, params: dict, scaler: dict, features: list[str] = VITALS,
                  out: str = "probability") -> DataFrame:
    """Class probabilities per row: features cast to float32, standardised in
    double, then the forward pass."""
    scaled = apply_scaler(df, scaler, as_float32=True, prefix="_z_")
    z = [F.col("_z_" + f) for f in features]
    n_classes = len(params["3/bias"])
    return scaled.withColumn(out, probability_column(params, z, n_classes)).drop(
        *["_z_" + f for f in features])


def without_each(df: DataFrame, params: dict, scaler: dict, target: int, features: list[str] = VITALS,
                 out: str = "chances") -> DataFrame:
    """Add ``out`` with the probability of class ``target`` as ``whole`` and, as
    ``without_0``, ``without_1`` and so on, after each feature is set to its mean."""
    ship_by_value(network)
    weights = {k: np.asarray(v, dtype=np.float64) for k, v in params.items()}
    names = ["whole", *[f"without_{i}" for i in range(len(features))]]

    @pandas_udf(StructType([StructField(n, DoubleType()) for n in names]))
    def chances(*cols: pd.Series) -> pd.DataFrame:
        z = np.column_stack([c.to_numpy(dtype=np.float64) for c in cols])
        values = [network.forward(z, weights)[:, target]]
        for i in range(z.shape[1]):
            changed = z.copy()
            changed[:, i] = 0.0  # the mean of a standardised feature
            values.append(network.forward(changed, weights)[:, target])
        return pd.DataFrame(dict(zip(names, values)))

    scaled = apply_scaler(df, scaler, as_float32=True, prefix="_z_")
    return scaled.withColumn(out, chances(*[F.col("_z_" + f) for f in features])).drop(*["_z_" + f for f in features])


# --- app request arrays ------------------------------------------------------------

def request_problem(vitals: Column, n_features: int = 6) -> Column:
    """Why a request's vitals array cannot be scored (NULL when it can)."""
    bad_item = F.exists(vitals, lambda x: x.isNull() | F.isnan(x))
    return (F.when(vitals.isNull(), F.lit("missing"))
            .when(F.size(vitals) != n_features, F.lit("wrong_length"))
            .when(bad_item, F.lit("null_item")))


def unpack_request(df: DataFrame, features: list[str] = VITALS, column: str = "vitals") -> DataFrame:
    """Array items as named double columns (NULL for unscorable arrays)."""
    ok = request_problem(F.col(column), len(features)).isNull()
    return df.withColumns({f: F.when(ok, F.get(F.col(column), i).cast("double"))
                           for i, f in enumerate(features)})
