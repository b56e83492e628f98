import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import functions as F

from tests.conftest import tables
from vitalscope.operators.stages import ClassNames, NetworkQuality, RiskNetwork, RiskNetworkModel, VitalsScaler, VitalsScalerModel
from vitalscope.plans import holdout, preparation, scoring
from vitalscope.plans.common import risk_names, training_rows
from vitalscope.sources import model_store as store
from vitalscope.sources.tables import LABEL, VITALS


def test_pipeline_scores_like_the_job(spark):
    d = tables("sf0.001")
    pipe = PipelineModel(stages=[VitalsScalerModel(store.load_scaler(spark, d)),
                                 RiskNetworkModel(store.load_network(spark, d)),
                                 ClassNames(risk_names(spark, d))])
    rows = training_rows(spark, d, ["record_id", *VITALS])
    got = pipe.transform(rows).select("record_id", F.col("probability").alias("p"), "class_name")
    want = scoring.predict_proba(spark, d)
    j = got.join(want, "record_id")
    assert j.count() == rows.count()
    assert j.filter(F.col("p") != F.col("probability")).count() == 0
    assert j.filter(F.col("class_name").isNull()).count() == 0


def test_scaler_estimator_fits_train_rows(spark):
    d = tables("sf0.001")
    train = preparation.train_rows(spark, d)
    model = Pipeline(stages=[VitalsScaler(VITALS)]).fit(train).stages[0]
    fitted = {r.feature: (r.mean, r.scale) for r in preparation.fit_scaler(spark, d).collect()}
    for f, m, s in zip(model.scaler["feature_names"], model.scaler["mean"], model.scaler["scale"]):
        assert fitted[f] == (m, s)
    scaled = model.transform(train.select(*VITALS, LABEL))
    assert abs(scaled.agg(F.avg("Age")).first()[0]) < 1e-6


def test_learning_rates_are_cross_validated(spark, scratch):
    """On readings whose classes lie apart, so a rate that barely learns loses."""
    rows = holdout.generate_vitals_by_class(spark, tables("sf0.01")).withColumnRenamed("row_id", "record_id")
    network = RiskNetwork(epochs=2, hidden=[16, 8])
    chain = Pipeline(stages=[VitalsScaler(VITALS), network])
    grid = ParamGridBuilder().addGrid(network.learningRate, [1e-7, 1e-2]).build()
    fitted = CrossValidator(estimator=chain, estimatorParamMaps=grid, evaluator=NetworkQuality(), numFolds=2, seed=1).fit(rows)
    assert fitted.avgMetrics[1] > 0.95 > fitted.avgMetrics[0]
    model = fitted.bestModel.stages[1]
    assert isinstance(model, RiskNetworkModel) and model.weights["0/kernel"].shape == (6, 16)
    assert NetworkQuality(metric="crossEntropy").evaluate(fitted.transform(rows)) < 0.3
    network.save(scratch + "/network")
    loaded = RiskNetwork.load(scratch + "/network")
    assert loaded.extractParamMap() == network.extractParamMap()
    with pytest.raises(TypeError):
        RiskNetwork(epochs="many")
