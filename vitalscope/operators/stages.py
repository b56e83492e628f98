"""``pyspark.ml`` stages over the scaling and scoring operators, so a
scaler and a stored network compose into a ``PipelineModel`` that scores
raw records in one narrow pass.  Fitted stages keep their numbers as
parameters, so a whole pipeline is saved and loaded as one unit.  The network is an
estimator with typed parameters, so Spark's tuning tools can search them."""

from __future__ import annotations

import uuid

import numpy as np
from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalscope.functions import network
from vitalscope.functions.arrays import argmax, clipped_log_loss
from vitalscope.functions.keyed import uniform
from vitalscope.operators import prepare
from vitalscope.operators.profile import class_weights
from vitalscope.operators.score import probability_column
from vitalscope.operators.train import TrainConfig, train_network
from vitalscope.sources.storage import saved, storage_root
from vitalscope.sources.tables import LABEL, VITALS


class VitalsScalerModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Standardises feature columns in place with fitted means and scales."""

    fitted = Param(Params._dummy(), "fitted", "feature names with their means and scales")

    def __init__(self, scaler: dict | None = None):
        super().__init__()
        self._set(fitted=scaler or {"feature_names": [], "mean": [], "scale": []})

    @property
    def scaler(self) -> dict:
        return self.getOrDefault(self.fitted)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return prepare.apply_scaler(dataset, self.scaler, as_float32=True)


class VitalsScaler(Estimator):
    """Fits mean and population standard deviation per feature (scale 1 for
    a constant feature) in one aggregate pass."""

    def __init__(self, features: list[str] | None = None):
        super().__init__()
        self.features = list(features or VITALS)

    def _fit(self, dataset: DataFrame) -> VitalsScalerModel:
        return VitalsScalerModel(prepare.scaler_to_dict(prepare.fit_scaler(dataset, self.features)))


class RiskNetworkModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``probability``, ``prediction`` and ``confidence`` from standardised
    feature columns with a stored network (Arrow-batched, no shuffle)."""

    tensors = Param(Params._dummy(), "tensors", "weights of every layer, as nested lists")
    inputs = Param(Params._dummy(), "inputs", "feature columns in network order")

    def __init__(self, weights: dict | None = None, features: list[str] | None = None):
        super().__init__()
        self._set(tensors={k: np.asarray(v, np.float64).tolist() for k, v in (weights or {}).items()},
                  inputs=list(features or VITALS))

    @property
    def weights(self) -> dict:
        return {k: np.asarray(v) for k, v in self.getOrDefault(self.tensors).items()}

    @property
    def features(self) -> list[str]:
        return self.getOrDefault(self.inputs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        n_classes = len(self.weights["3/bias"])
        prob = probability_column(self.weights, [F.col(f) for f in self.features], n_classes)
        out = dataset.withColumn("probability", prob)
        return out.withColumns({"prediction": argmax(F.col("probability")),
                                "confidence": F.array_max("probability")})

    def n_params(self) -> int:
        return network.n_params(self.weights)


def _typed(name: str, doc: str, convert) -> Param:
    return Param(Params._dummy(), name, doc, typeConverter=convert)


class RiskNetwork(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Trains the risk network on standardised feature columns.

    ``fit`` needs a unique key, the features and a label from 0; rows without a label
    are left out.  Classes weigh the same in all.  Rows whose key draws below
    ``validationShare`` don't train but decide when to stop.  The settings mean the
    same as those of ``TrainConfig``, which gives their defaults."""

    featuresCols = _typed("featuresCols", "standardised feature columns in network order", TypeConverters.toListString)
    labelCol = _typed("labelCol", "column of the class, from 0", TypeConverters.toString)
    keyCol = _typed("keyCol", "column with a whole number of its own for each row", TypeConverters.toString)
    numClasses = _typed("numClasses", "number of classes", TypeConverters.toInt)
    hidden = _typed("hidden", "units of the two hidden layers", TypeConverters.toListInt)
    dropout = _typed("dropout", "share of units left out after each hidden layer", TypeConverters.toListFloat)
    l2 = _typed("l2", "penalty on the squares of both hidden kernels", TypeConverters.toFloat)
    learningRate = _typed("learningRate", "step size of the first epoch", TypeConverters.toFloat)
    epochs = _typed("epochs", "epochs at most", TypeConverters.toInt)
    patience = _typed("patience", "epochs without a lower validation loss before the end", TypeConverters.toInt)
    batchSize = _typed("batchSize", "rows of a step", TypeConverters.toInt)
    rowsPerShard = _typed("rowsPerShard", "training rows of a shard", TypeConverters.toInt)
    validationShare = _typed("validationShare", "share of rows that decide when to stop", TypeConverters.toFloat)
    seed = _typed("seed", "seed of weights, order and dropout", TypeConverters.toInt)

    def __init__(self, **settings):
        super().__init__()
        c = TrainConfig()
        self._setDefault(featuresCols=list(VITALS), labelCol=LABEL, keyCol="record_id", numClasses=3, hidden=list(c.hidden),
                         dropout=list(c.dropout), l2=c.l2, learningRate=c.lr, epochs=c.epochs, patience=c.patience,
                         batchSize=c.batch_size, rowsPerShard=c.rows_per_shard, validationShare=0.125, seed=c.seed)
        self._set(**settings)

    def _fit(self, dataset: DataFrame) -> RiskNetworkModel:
        get = {p.name: self.getOrDefault(p) for p in self.params}
        features = get["featuresCols"]
        rows = saved(dataset.where(F.col(get["labelCol"]).isNotNull()).select(
            F.col(get["keyCol"]).alias("record_id"), *features, F.col(get["labelCol"]).cast("int").alias("label")), "network-rows")
        held = uniform("validation", "record_id", get["seed"]) < get["validationShare"]
        # One row per class.
        train = rows.where(~held).join(F.broadcast(class_weights(rows.where(~held), "label").select("label", "weight")), "label")
        config = TrainConfig(hidden=tuple(get["hidden"]), dropout=tuple(get["dropout"]), l2=get["l2"], lr=get["learningRate"],
                             epochs=get["epochs"], patience=get["patience"], batch_size=get["batchSize"],
                             rows_per_shard=get["rowsPerShard"], seed=get["seed"])
        folder = f"{storage_root(dataset.sparkSession)}/vitalscope/networks/{uuid.uuid4().hex}"
        result = train_network(dataset.sparkSession, train, rows.where(held), features, config, folder, get["numClasses"])
        return RiskNetworkModel(result.params, features)


class NetworkQuality(Evaluator, DefaultParamsReadable, DefaultParamsWritable):
    """Share of right predictions, or mean cross-entropy (less is better)."""

    metric = _typed("metric", "accuracy or crossEntropy", TypeConverters.toString)
    labelCol = _typed("labelCol", "column of the class, from 0", TypeConverters.toString)

    def __init__(self, **settings):
        super().__init__()
        self._setDefault(metric="accuracy", labelCol=LABEL)
        self._set(**settings)

    def isLargerBetter(self) -> bool:
        return self.getOrDefault("metric") == "accuracy"

    def _evaluate(self, dataset: DataFrame) -> float:
        label = F.col(self.getOrDefault("labelCol"))
        value = {"accuracy": (F.col("prediction") == label).cast("double"),
                 "crossEntropy": clipped_log_loss(F.col("probability"), label)}[self.getOrDefault("metric")]
        return dataset.agg(F.avg(value)).first()[0]


class ClassNames(Transformer):
    """Adds ``class_name`` for ``prediction``; unknown codes give NULL."""

    def __init__(self, names: dict | None = None, column: str = "prediction"):
        super().__init__()
        self.names = names or {}
        self.column = column

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return prepare.decode_labels(dataset, self.names, self.column)
