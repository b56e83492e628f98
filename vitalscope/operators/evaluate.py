"""Evaluation of scored tables.

A scored table has ``label`` (true class), ``probability`` (array of class
probabilities), ``prediction`` and ``confidence``, plus any grouping columns
such as ``model_version``.  Every metric is a grouped aggregation that
combines map-side; only results sized by groups, classes or bins are small
enough to be joined back by broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalscope.functions.arrays import argmax, clipped_log_loss
from vitalscope.operators.ranking import in_ranges
from vitalscope.sources.storage import saved


def add_prediction(df: DataFrame, probability: str = "probability") -> DataFrame:
    """Most probable class (lowest index on ties) and its probability."""
    p = F.col(probability)
    return df.withColumns({"prediction": argmax(p), "confidence": F.array_max(p)})


def evaluate(scored: DataFrame, group: list[str], penalty: Column | None = None) -> DataFrame:
    """Rows, accuracy and mean clipped cross-entropy per group (plus an
    optional per-group L2 penalty column already on the rows' groups)."""
    out = scored.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
        F.avg(clipped_log_loss(F.col("probability"), F.col("label"))).alias("cross_entropy"))
    return out


def grade(accuracy: Column, good: float = 0.85, fair: float = 0.75) -> Column:
    return (F.when(accuracy >= good, F.lit("GOOD")).when(accuracy >= fair, F.lit("FAIR"))
            .otherwise(F.lit("POOR")))


def confusion_matrix(scored: DataFrame, group: list[str], n_classes: int = 3) -> DataFrame:
    """All K x K cells per group, zeros included, from one aggregate: one
    conditional count per cell, then the cell array is exploded."""
    cells = []
    for a in range(n_classes):
        for b in range(n_classes):
            cells.append(F.struct(F.lit(a).alias("label"), F.lit(b).alias("prediction"),
                                  F.count_if((F.col("label") == a) & (F.col("prediction") == b))
                                  .alias("n")))
    agg = scored.groupBy(*group).agg(F.array(*cells).alias("_cells"))
    return agg.select(*group, F.inline("_cells")).select(
        *group, F.col("label").cast("int"), F.col("prediction").cast("int"),
        F.col("n").cast("bigint"))


def confusion_normalized(confusion: DataFrame, group: list[str]) -> DataFrame:
    """Each cell over its true-class row total; NULL for an empty row."""
    w = Window.partitionBy(*group, "label")
    return confusion.select(*group, "label", "prediction",
                            F.try_divide(F.col("n").cast("double"), F.sum("n").over(w)).alias("share"))


def classification_report(confusion: DataFrame, group: list[str], names: dict) -> DataFrame:
    """Per-class precision, recall, F1 and support, then accuracy, macro and
    weighted averages, from the (small) confusion table."""
    c = confusion
    g = group
    correct = c.filter(F.col("label") == F.col("prediction")).select(*g, F.col("label").alias("k"),
                                                                     F.col("n").alias("tp"))
    support = c.groupBy(*g, F.col("label").alias("k")).agg(F.sum("n").alias("support"))
    predicted = c.groupBy(*g, F.col("prediction").alias("k")).agg(F.sum("n").alias("pred"))
    per = (correct.join(support, [*g, "k"]).join(predicted, [*g, "k"])
           .withColumns({
               "precision": F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("pred")), F.lit(0.0)),
               "recall": F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("support")), F.lit(0.0)),
           })
           .withColumn("f1", F.coalesce(F.try_divide(
               2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")),
               F.lit(0.0))))
    name_map = F.create_map(*[x for k, v in sorted(names.items()) for x in (F.lit(k), F.lit(v))])
    per = per.withColumn("row", F.element_at(name_map, F.col("k")))
    totals = per.groupBy(*g).agg(
        F.sum("support").alias("n"), F.sum("tp").alias("n_correct"),
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        F.sum(F.col("precision") * F.col("support")).alias("wp"),
        F.sum(F.col("recall") * F.col("support")).alias("wr"),
        F.sum(F.col("f1") * F.col("support")).alias("wf"))
    acc = F.coalesce(F.try_divide(F.col("n_correct").cast("double"), F.col("n")), F.lit(0.0))
    rows_acc = totals.select(*g, F.lit("accuracy").alias("row"), F.lit(None).cast("double").alias("precision"),
                             F.lit(None).cast("double").alias("recall"), acc.alias("f1"),
                             F.col("n").alias("support"), F.lit(3).alias("_o"))
    rows_macro = totals.select(*g, F.lit("macro avg").alias("row"), F.col("mp").alias("precision"),
                               F.col("mr").alias("recall"), F.col("mf").alias("f1"),
                               F.col("n").alias("support"), F.lit(4).alias("_o"))

    def wavg(col):
        return F.coalesce(F.try_divide(F.col(col), F.col("n").cast("double")), F.lit(0.0))

    rows_weighted = totals.select(*g, F.lit("weighted avg").alias("row"), wavg("wp").alias("precision"),
                                  wavg("wr").alias("recall"), wavg("wf").alias("f1"),
                                  F.col("n").alias("support"), F.lit(5).alias("_o"))
    rows_class = per.select(*g, "row", "precision", "recall", "f1", "support", F.col("k").alias("_o"))
    out = rows_class.unionByName(rows_acc).unionByName(rows_macro).unionByName(rows_weighted)
    return out.select(*g, "row", "precision", "recall", "f1",
                      F.col("support").cast("bigint"), "_o")


def melt_probabilities(scored: DataFrame, keep: list[str]) -> DataFrame:
    """One row per (row, scored class) with that class's probability."""
    return scored.select(*keep, "label", F.posexplode("probability").alias("scored_class", "probability")) \
        .withColumn("scored_class", F.col("scored_class").cast("int"))


def one_vs_rest(scored: DataFrame, group: list[str], n_classes: int = 3) -> DataFrame:
    """Score counts per (group, class, score): positives and negatives."""
    melted = scored.select(*group, "label", F.posexplode("probability").alias("class", "score"))
    return (melted.groupBy(*group, "class", "score")
            .agg(F.count_if(F.col("label") == F.col("class")).alias("pos"),
                 F.count_if(F.col("label") != F.col("class")).alias("neg"))
            .withColumn("class", F.col("class").cast("int")))


def _curve_points(scored: DataFrame, group: list[str], n_classes: int) -> DataFrame:
    """Distinct scores of every (group, class) with ``tp`` and ``fp`` at or above them.

    ``P`` and ``N`` are the totals and ``next`` holds ``pos`` and ``neg`` of the next
    lower score.  Sums and neighbours are found within ranges of the scores; a
    table with a row per range and curve carries them over the edges."""
    g = [*group, "class"]
    points = in_ranges(saved(one_vs_rest(scored, group, n_classes), "score-counts"), [*g, F.col("score").desc()])
    row = F.struct("pos", "neg")
    curve = Window.partitionBy(*g)
    along, before = curve.orderBy("_range"), curve.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    edges = points.groupBy("_range", *g).agg(
        F.sum("pos").alias("_pos"), F.sum("neg").alias("_neg"), F.min_by(row, "_at").alias("_first")).select(
        "_range", *g, F.coalesce(F.sum("_pos").over(before), F.lit(0)).alias("_tp"),
        F.coalesce(F.sum("_neg").over(before), F.lit(0)).alias("_fp"), F.lead("_first").over(along).alias("_over"),
        F.sum("_pos").over(curve).alias("P"), F.sum("_neg").over(curve).alias("N"))
    inside = Window.partitionBy("_range", *g).orderBy("_at")
    points = points.withColumns({"tp": F.sum("pos").over(inside), "fp": F.sum("neg").over(inside), "next": F.lead(row).over(inside)})
    return points.join(edges, ["_range", *g]).withColumns({
        "tp": F.col("tp") + F.col("_tp"), "fp": F.col("fp") + F.col("_fp"), "next": F.coalesce("next", "_over")})


def roc_auc(scored: DataFrame, group: list[str], n_classes: int = 3) -> DataFrame:
    """Exact area under each one-against-the-rest curve, ties counting half.

    AUC = sum over scores of neg * (2 * tp_before + pos) / (2 * P * N), where
    tp_before counts positives with a strictly higher score: a distributed
    running sum over the distinct scores."""
    area = _curve_points(scored, group, n_classes).groupBy(*group, "class").agg(
        F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"),
        F.sum(F.col("neg").cast("double") * (2 * (F.col("tp") - F.col("pos")) + F.col("pos")))
        .alias("_area"))
    return _all_classes(area, group, n_classes).select(
        *group, "class", F.coalesce("n_pos", F.lit(0)).cast("bigint").alias("n_pos"),
        F.coalesce("n_neg", F.lit(0)).cast("bigint").alias("n_neg"),
        F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
               F.col("_area") / (2.0 * F.col("n_pos") * F.col("n_neg"))).alias("auc"))


def _all_classes(per_class: DataFrame, group: list[str], n_classes: int) -> DataFrame:
    groups = per_class.select(*group).distinct()
    grid = groups.withColumn("class", F.explode(F.sequence(F.lit(0), F.lit(n_classes - 1))))
    return grid.join(per_class, [*group, "class"], "left")


def roc_curve(scored: DataFrame, group: list[str], n_classes: int = 3,
              drop_intermediate: bool = True) -> DataFrame:
    """ROC points per (group, class) at each distinct score, descending.

    An interior point is dropped when fp and tp change by the same amounts
    before and after it; (0, 0) is put first at threshold +infinity.  Kept points
    are numbered within ranges, after those of the ranges before."""
    g = [*group, "class"]
    points = _curve_points(scored, group, n_classes).where("P > 0 and N > 0")
    if drop_intermediate:
        points = points.where("tp + fp = pos + neg or next is null or next.pos != pos or next.neg != neg")
    inside = Window.partitionBy("_range", *g).orderBy("_at")
    kept = saved(points.select("_range", *g, "score", "tp", "fp", "P", "N", F.row_number().over(inside).alias("_k")), "roc-points")
    before = Window.partitionBy(*g).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = kept.groupBy("_range", *g).agg(F.count(F.lit(1)).alias("_n")).select(
        "_range", *g, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    body = kept.join(offsets, ["_range", *g]).select(
        *g, (F.col("_before") + F.col("_k")).cast("int").alias("point_index"), F.col("score").alias("threshold"),
        (F.col("fp") / F.col("N")).alias("fpr"), (F.col("tp") / F.col("P")).alias("tpr"))
    origin = kept.select(*g).distinct().select(
        *g, F.lit(0).alias("point_index"), F.lit(float("inf")).alias("threshold"),
        F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return origin.unionByName(body)


def approx_roc_auc(scored: DataFrame, group: list[str], n_classes: int = 3,
                   bins_per_unit: int = 200) -> DataFrame:
    """AUC from score histograms with equal bins of the log-odds, so that
    scores crowded near 0 or 1 stay apart; 0 and 1 have bins of their own.
    Scores in one bin are treated as tied, so the error is at most the share of
    (positive, negative) pairs that share a bin.  Log-odds of doubles lie
    within 750, which bounds the histogram whatever the table size."""
    melted = scored.select(*group, "label", F.posexplode("probability").alias("class", "score"))
    binned = melted.withColumn("score", F.when(F.col("score") <= 0, F.lit(-1000 * bins_per_unit)).when(
        F.col("score") >= 1, F.lit(1000 * bins_per_unit)).otherwise(
        F.floor((F.log("score") - F.log1p(-F.col("score"))) * bins_per_unit)))
    counts = (binned.groupBy(*group, "class", "score")
              .agg(F.count_if(F.col("label") == F.col("class")).alias("pos"),
                   F.count_if(F.col("label") != F.col("class")).alias("neg"))
              .withColumn("class", F.col("class").cast("int")))
    w = Window.partitionBy(*group, "class").orderBy(F.col("score").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    # a bounded number of rows per (group, class): a bounded window
    ranked = counts.withColumn("tp", F.sum("pos").over(w))
    area = ranked.groupBy(*group, "class").agg(
        F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"),
        F.sum(F.col("neg").cast("double") * (2 * (F.col("tp") - F.col("pos")) + F.col("pos")))
        .alias("_area"))
    return _all_classes(area, group, n_classes).select(
        *group, "class", F.coalesce("n_pos", F.lit(0)).cast("bigint").alias("n_pos"),
        F.coalesce("n_neg", F.lit(0)).cast("bigint").alias("n_neg"),
        F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
               F.col("_area") / (2.0 * F.col("n_pos") * F.col("n_neg"))).alias("auc"))


def confidence_histogram(scored: DataFrame, group: list[str], bins: int = 30) -> DataFrame:
    """Separate histograms of confidence for right and wrong predictions.

    Each (group, correct) has its own range: least to greatest confidence, a
    constant group spans v - 0.5 to v + 0.5, an empty group 0 to 1.  The last
    bin also holds the maximum.  Ranges are stored with two rows per group, so
    Spark knows their size and sends them to the rows if it is small; empty bins
    come from exploding the bin sequence."""
    d = scored.withColumn("correct", F.col("prediction") == F.col("label"))
    groups = scored.select(*group).distinct()
    kinds = groups.withColumn("correct", F.explode(F.array(F.lit(True), F.lit(False))))
    rng = d.groupBy(*group, "correct").agg(F.min("confidence").alias("lo"),
                                           F.max("confidence").alias("hi"))
    rng = saved(kinds.join(rng, [*group, "correct"], "left").select(
        *group, "correct",
        F.when(F.col("lo").isNull(), F.lit(0.0)).when(F.col("lo") == F.col("hi"), F.col("lo") - 0.5)
        .otherwise(F.col("lo")).alias("lo"),
        F.when(F.col("hi").isNull(), F.lit(1.0)).when(F.col("lo") == F.col("hi"), F.col("hi") + 0.5)
        .otherwise(F.col("hi")).alias("hi")), "confidence-ranges")
    width = (F.col("hi") - F.col("lo")) / F.lit(bins)
    b = F.least(F.floor((F.col("confidence") - F.col("lo")) / width), F.lit(bins - 1)).cast("int")
    counts = d.join(rng, [*group, "correct"]).withColumn("bin", b) \
        .groupBy(*group, "correct", "bin").agg(F.count(F.lit(1)).alias("n"))
    grid = rng.withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
    return (grid.join(counts, [*group, "correct", "bin"], "left")
            .select(*group, "correct", F.col("bin").cast("int"),
                    (F.col("lo") + F.col("bin") * width).alias("bin_start"),
                    (F.col("lo") + (F.col("bin") + 1) * width).alias("bin_end"),
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))
