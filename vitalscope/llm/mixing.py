"""Mix sources to target weights by weighted sampling without replacement.

Each document gets the key ``-ln(u) / weight`` with a fixed uniform ``u`` of its
id and text and a weight for its quality, so taking documents by rising key
draws good ones first.  A source's target is met by whole epochs and then by
documents in key order until their words add up to the rest.

Only one bucket of keys per source, the one where the rest runs out, is ever
ranked; all other documents are decided by comparison with that source's cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalscope.llm.words import whole_rows
from vitalscope.sources.storage import saved

#: A source is repeated this often at most.
MOST_EPOCHS = 3
SEED = 20
#: Quality weight of a text of symbols; plain text has 1.
LEAST_WEIGHT = 0.1
#: Buckets of keys per source.
BUCKETS = 65536


def sized(docs: DataFrame) -> DataFrame:
    """Add ``size`` (words), the sampling key ``_key`` and its bucket to ``docs``.

    The quality weight is 1 for plain text and falls towards LEAST_WEIGHT as
    symbols take the place of words.  Buckets are even for a source whose documents
    have the largest and the smallest weight in equal numbers.  Whatever the weights
    are, a bucket is expected to hold at most 2.5 / BUCKETS of a source's documents.
    """
    text = F.coalesce("text", F.lit(""))
    size = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("bigint")
    symbols = F.regexp_count(text, F.lit("[#*$%&|<>{}]"))
    uniform = (F.shiftrightunsigned(F.xxhash64(F.col("doc_id"), text, F.lit(SEED)), 11) + F.lit(0.5)) * F.lit(2.0 ** -53)
    weight = F.greatest(F.lit(LEAST_WEIGHT), 1 - symbols / F.greatest(F.col("size"), F.lit(1)))
    beyond = (F.exp(-F.col("_key")) + F.exp(-LEAST_WEIGHT * F.col("_key"))) / 2
    return docs.withColumn("size", size).withColumn("_key", -F.log(uniform) / weight).withColumn(
        "_bucket", F.floor(BUCKETS * (1 - beyond)))


def targets(sizes: DataFrame) -> DataFrame:
    """Add ``target`` to ``sizes(source, source_size)``, one row per source.

    Sources in code point order, null last, weigh 1, 2, 3, 1, ... and share all
    words.  A source above MOST_EPOCHS times its size stops there and the rest
    is shared again by weight.  That ends where every open source gets the same
    words per weight, the level at which all targets add up to the total.
    """
    everything = Window.partitionBy()
    by_name, by_limit = Window.orderBy(F.asc_nulls_last("source")), Window.orderBy("per_weight")
    return sizes.withColumn("weight", (F.row_number().over(by_name) - 1) % 3 + 1).withColumn(
        "most", F.lit(MOST_EPOCHS) * F.col("source_size")).withColumn(
        "per_weight", F.col("most") / F.col("weight")).withColumn(
        "at_limit", F.sum("most").over(by_limit) + F.col("per_weight") * (
            F.sum("weight").over(everything) - F.sum("weight").over(by_limit)) <= F.sum("source_size").over(everything)).withColumn(
        "level", (F.sum("source_size").over(everything) - F.sum(F.when(F.col("at_limit"), F.col("most")).otherwise(0)).over(everything))
        / F.nullif(F.sum(F.when(F.col("at_limit"), 0).otherwise(F.col("weight"))).over(everything), F.lit(0))).select(
        "source", "source_size", F.when(F.col("at_limit"), F.col("most")).otherwise(
            F.least("most", F.col("level") * F.col("weight"))).cast("double").alias("target"))


def cuts(documents: DataFrame) -> DataFrame:
    """Per source: its target, complete epochs, and the bucket and key up to which documents come once more."""
    buckets = saved(documents.groupBy("source", "_bucket").agg(F.sum("size").alias("words")), "mix-buckets")
    wanted = targets(buckets.groupBy("source").agg(F.sum("words").alias("source_size"))).withColumn(
        "epochs", F.coalesce(F.floor(F.col("target") / F.nullif("source_size", F.lit(0))), F.lit(0))).withColumn(
        "rest", F.col("target") - F.col("epochs") * F.col("source_size"))
    wanted = saved(wanted, "mix-targets").withColumnRenamed("source", "_source")
    before = F.sum("words").over(Window.partitionBy("source").orderBy("_bucket")) - F.col("words")
    last = buckets.withColumn("before", before).join(wanted, F.col("source").eqNullSafe(F.col("_source"))).where(
        "before < rest and before + words >= rest").groupBy("_source").agg(
        F.min("_bucket").alias("cut_bucket"), F.min_by("before", "_bucket").alias("before"), F.first("rest").alias("rest"))
    inside = documents.join(last, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_bucket") == F.col("cut_bucket")))
    running = F.col("before") + F.sum("size").over(
        Window.partitionBy("_source").orderBy("_key").rowsBetween(Window.unboundedPreceding, 0))
    # The document in which the target falls is taken if that comes nearer to it.
    ends = inside.withColumn("middle", running - F.col("size") / 2).groupBy("_source").agg(
        F.first("cut_bucket").alias("cut_bucket"), F.max(F.expr("if(middle <= rest, _key, null)")).alias("cut_key"))
    return saved(wanted.join(ends.withColumnRenamed("_source", "_s"), F.col("_source").eqNullSafe(F.col("_s")), "left").drop("_s"), "mix-cuts")


def mix(documents: DataFrame, cut: DataFrame) -> DataFrame:
    """Add ``source_size``, ``target`` and ``taken`` (words, repeats counted) to ``sized`` documents."""
    more = F.coalesce(F.expr("_bucket < cut_bucket or (_bucket = cut_bucket and _key <= cut_key)"), F.lit(False))
    return documents.join(cut, F.col("source").eqNullSafe(F.col("_source"))).withColumn(
        "taken", ((F.col("epochs") + more.cast("int")) * F.col("size")).cast("bigint")).drop(
        "_source", "_key", "_bucket", "epochs", "rest", "cut_bucket", "cut_key")


def mixed_sizes(docs: DataFrame) -> DataFrame:
    """What the mix takes of every row of ``docs(doc_id, text, source, ...)``.

    Returns ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and
    ``taken``.  A null text has no words and is never taken; null is a source of
    its own; rows repeated in full are taken or left together.
    """
    documents = saved(sized(docs.select("doc_id", "source", "text")).drop("text"), "mix-documents")
    return mix(documents, cuts(documents))


def mixed(docs: DataFrame) -> DataFrame:
    """Rows of ``docs`` that the mix takes, with ``copies``, the times each is repeated.

    Nulls and repeated rows are treated as by ``mixed_sizes``.  Other columns stay
    as they are, but for an earlier ``copies``, which is replaced.
    """
    slim = saved(sized(docs.select("doc_id", "source", "text")).drop("text"), "mix-documents")
    taken = mix(sized(whole_rows(docs, "doc_id", "source", "text")), cuts(slim)).where("taken > 0")
    return taken.select(*[F.col("_row")[c].alias(c) for c in docs.columns if c != "copies"], F.expr("taken div size").alias("copies"))
