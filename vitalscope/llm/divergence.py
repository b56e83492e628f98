"""Divergence audit: how far the words of sources lie apart within a language.

A group is a source within a language.  Groups are compared term by term, as a
cube: a task owns two blocks of groups and one block of terms, works out the
partial divergences of all pairs between the blocks from the slices it was sent,
and the parts are added up along the terms.  No task holds a whole vocabulary.

Shares are whole numbers of a billion, so that sums don't depend on their order.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalscope.llm.words import slices
from vitalscope.sources.storage import saved

#: Documents of a language that must hold a term.
LEAST_DOCUMENTS = 10
#: Terms reported for each group.
TOP_TERMS = 10
#: Groups and terms of a block on average.
GROUP_BLOCK = 64
TERM_BLOCK = 4096

#: Letters and everything beyond ASCII, in lower-cased UTF-8.
TERM = re.compile(rb"[a-z\x80-\xff]+")
#: Terms held as objects at a time, and distinct ones counted before they are passed on.
BLOCK = 200_000
HELD = 500_000

_COUNTS = "lang string, source string, term string, n bigint, docs bigint"


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each term and documents with it, by group.

    Every document also counts for the empty term, so that groups without terms occur."""
    counts: dict = defaultdict(lambda: (Counter(), Counter()))

    def flush() -> Iterator[pa.RecordBatch]:
        for (lang, source), (n, docs) in counts.items():
            terms = list(docs)
            yield pa.RecordBatch.from_arrays([
                pa.array([lang] * len(terms)), pa.array([source] * len(terms)), pa.array(terms, pa.binary()).cast(pa.string()),
                pa.array([n[t] for t in terms], pa.int64()), pa.array([docs[t] for t in terms], pa.int64())],
                ["lang", "source", "term", "n", "docs"])
        counts.clear()

    held = 0
    for batch in slices(batches):
        texts = batch.column("text").cast(pa.large_binary())
        for text, lang, source in zip(texts, batch.column("lang").to_pylist(), batch.column("source").to_pylist()):
            n, docs = counts[lang, source]
            before = len(docs)
            found, distinct = TERM.finditer((text.as_py() or b"").lower()), {b""}
            while terms := [m[0] for m in islice(found, BLOCK)]:
                n.update(terms)
                distinct.update(terms)
            docs.update(distinct)
            held += len(docs) - before
            if held > HELD:
                yield from flush()
                held = 0
    yield from flush()


def _share(n: str, total: str) -> Column:
    """Smoothed share of a term that a group holds ``n`` times, in billionths."""
    return F.expr(f"1 + cast(1000000000 as decimal(10)) * cast({n} + 2 as decimal(19)) div nullif({total} + 2 * v, 0)")


def _cell(table: pa.Table) -> pa.Table:
    """Partial divergences of the pairs between two blocks of groups over a block of terms.

    Rows without a term bring every group of the blocks with its share of terms
    that it doesn't hold.  ``terms`` counts the terms that any group holds.
    """
    lang, term = table.column("lang")[0].as_py(), table.column("term").combine_chunks().dictionary_encode()
    p = table.column("p").to_numpy()
    names = table.column("source").combine_chunks().dictionary_encode()
    source = names.indices.to_numpy()
    side = table.column("block").to_numpy()
    whole = table.column("term").is_null().to_numpy()
    n_terms = len(term.dictionary)
    shares = np.zeros((len(names.dictionary), n_terms), np.int64)
    absent, block = np.zeros(len(shares), np.int64), np.zeros(len(shares), np.int64)
    absent[source[whole]], block[source[whole]] = p[whole], side[whole]
    shares[:] = absent[:, None]
    shares[source[~whole], term.indices.drop_null().to_numpy()] = p[~whole]
    same = block.min() == block.max() and table.column("i")[0] == table.column("j")[0]
    left, right = (np.arange(len(shares)),) * 2 if same else (np.flatnonzero(block == block.min()), np.flatnonzero(block != block.min()))
    out = [[], [], [], []]
    for k, a in enumerate(left):
        others = right[k + 1:] if same else right
        for store, values in zip(out, (np.full(len(others), a), others, _apart(shares[a], shares[others]).sum(axis=1),
                                       _apart(absent[a], absent[others]))):
            store.append(values)
    a, b, value, empty = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in out)
    return pa.table({"lang": pa.array([lang] * len(a), pa.string()), "a": names.dictionary.take(pa.array(a)),
                     "b": names.dictionary.take(pa.array(b)), "value": value, "empty": empty,
                     "terms": np.full(len(a), n_terms)})


def _apart(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // (p + q)  # below 10**18, as shares are at most 10**9 + 1


def divergences(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS,
                group_block: int = GROUP_BLOCK, term_block: int = TERM_BLOCK) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` for ``docs(text, lang, source)``.

    Part ``pair`` gives every group its divergence from each other source of the
    language, largest first; part ``term`` its ``top_terms`` most telling terms among
    those it holds more often than the language does.  Terms in fewer than
    ``least_documents`` documents of a language are left out.  Nulls in any of the
    three columns count as empty; repeated rows count each; ties go by item.
    Other columns are ignored.
    """
    texts = docs.select("text", *[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")])
    counts = texts.mapInArrow(_count, _COUNTS).groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    of_term = Window.partitionBy("lang", "term")
    counts = counts.withColumns({"docs": F.sum("docs").over(of_term), "lang_n": F.sum("n").over(of_term),
                                 "first": F.row_number().over(of_term.orderBy("source")) == 1})
    counts = saved(counts.where(F.col("term").eqNullSafe("") | (F.col("docs") >= least_documents)), "term-counts")
    # One row per language and one per group, stored so that Spark knows their size.
    langs = counts.groupBy("lang").agg(F.count_if(F.expr("first and term != ''")).alias("v"), F.sum("n").alias("lang_total"),
                                       F.count_if(F.expr("term = ''")).alias("sources"))
    groups = saved(counts.groupBy("lang", "source").agg(F.sum("n").alias("total")).join(langs, "lang").withColumns({
        "blocks": F.ceil(F.col("sources") / group_block), "term_blocks": F.greatest(F.lit(1), F.ceil(F.col("v") / term_block))})
        .withColumn("block", F.pmod(F.xxhash64("source"), "blocks")), "groups")
    shares = counts.join(groups, ["lang", "source"]).withColumns({"p": F.coalesce(_share("n", "total"), F.lit(1)),
                                                                 "q": _share("lang_n", "lang_total")})
    return _pairs(shares, groups).unionByName(_terms(shares, top_terms))


def _pairs(shares: DataFrame, groups: DataFrame) -> DataFrame:
    of_term = F.array(F.pmod(F.xxhash64("term"), "term_blocks"))
    every = F.sequence(F.lit(0).cast("bigint"), F.col("term_blocks") - 1)
    slice_ = shares.select("lang", "source", "block", "blocks", F.expr("nullif(term, '')").alias("term"), "p",
                           F.explode(F.when(F.col("term") == "", every).otherwise(of_term)).alias("k"))
    cells = slice_.withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))).select(
        "lang", "source", "block", "term", "p", "k", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
    parts = cells.groupBy("lang", "i", "j", "k").applyInArrow(
        _cell, "lang string, a string, b string, value bigint, empty bigint, terms bigint")
    # Blocks of terms may hold a pair either way round.
    whole = parts.groupBy("lang", F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(
        F.sum("value").alias("value"), F.first("empty").alias("empty"), F.sum("terms").alias("terms"))
    # Terms that no group of the two blocks holds were in no slice.
    v = groups.select("lang", "v").distinct()
    whole = whole.join(v, "lang").withColumn("value", F.col("value") + (F.col("v") - F.col("terms")) * F.col("empty"))
    both = F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")), F.struct(F.col("b").alias("source"), F.col("a").alias("item")))
    return _ranked(whole.select("lang", F.inline(both), "value"), "pair")


def _terms(shares: DataFrame, most: int) -> DataFrame:
    value = F.expr("(p - q) * (p - q) div (p + q)")
    own = shares.where("n > 0 and p > q").select("lang", "source", F.col("term").alias("item"), value.alias("value"))
    return _ranked(own, "term").where(F.col("rank") <= most)


def _ranked(items: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    return items.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))
