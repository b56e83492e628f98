"""Secrets in texts, told from copied examples by who owns them.

Patterns find passwords, access keys and long hexadecimal strings; these always
count.  Other random-looking strings are only candidates.  Over the whole corpus
each candidate's hash is counted by distinct owners and repositories, where a
text and its near copies belong to one owner: copying a document does not make
the credential in it an example.  A string that is spread widely even so is a
copied example; any other looks like a live credential and is reported too.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from itertools import accumulate
from math import log2

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalscope.llm.near_duplicates import near_duplicates
from vitalscope.llm.words import slices, whole_rows
from vitalscope.sources.storage import saved

KINDS = ("assign", "access", "hex", "random")
#: Distinct owners from which a certain secret counts as shared.
SHARED = 2
#: Owners and repositories, both needed, from which a random-looking string is a copied example.
COPIED = (5, 8)

_ASSIGN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_PATTERNS = {
    "assign": re.compile(_ASSIGN, re.IGNORECASE | re.ASCII),
    "access": re.compile("AKIA[A-Z0-9]+"),
    "hex": re.compile("[0-9a-f]{24,}"),
    "random": re.compile("[A-Za-z0-9+/_-]{24,}"),
}
#: Every text with a match of a pattern matches this one, in linear time.
_ANY = r"(?i:(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=])|AKIA|[A-Za-z0-9+/_-]{24}"
_FOUND = "doc_id bigint, text_key bigint, owner string, repository string, secrets array<struct<kind:int,start:int,end:int,hash:bigint>>"


def _random(text: str) -> bool:
    """Letters of both cases and digits, hard to predict from each other."""
    if not (re.search("[a-z]", text) and re.search("[A-Z]", text) and re.search("[0-9]", text)):
        return False
    return -sum(n / len(text) * log2(n / len(text)) for n in Counter(text).values()) >= 3.5


def find(text: str) -> list[tuple[int, int, int, str]]:
    """``(kind, start, end, secret)`` in code points; random strings only outside the other kinds."""
    found = [(0, m.start(), m.end(), m[2]) for m in _PATTERNS["assign"].finditer(text) if len(m[2]) >= 6]
    found += [(1, m.start(), m.end(), m[0]) for m in _PATTERNS["access"].finditer(text) if len(m[0]) >= 20]
    found += [(2, m.start(), m.end(), m[0]) for m in _PATTERNS["hex"].finditer(text)]
    certain = sorted((a, b) for _, a, b, _ in found)
    starts, reach = [a for a, _ in certain], [0, *accumulate((b for _, b in certain), max)]
    # Of the certain ones that start before its end, none may reach into a random one.
    found += [(3, m.start(), m.end(), m[0]) for m in _PATTERNS["random"].finditer(text)
              if _random(m[0]) and reach[bisect_left(starts, m.end())] <= m.start()]
    return found


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        texts = batch.column("text")
        likely = pc.match_substring_regex(texts, _ANY).to_pylist()
        secrets = [[{"kind": k, "start": a, "end": b, "hash": int.from_bytes(blake2b(s.encode(), digest_size=8).digest(), "little", signed=True)}
                    for k, a, b, s in find(texts[i].as_py())] if yes else [] for i, yes in enumerate(likely)]
        kind = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("hash", pa.int64())]))
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("doc_id", "text_key", "owner", "repository")), pa.array(secrets, kind)],
            ["doc_id", "text_key", "owner", "repository", "secrets"])


def _copied(docs: DataFrame, each: DataFrame, spread: DataFrame) -> DataFrame:
    """Hashes of random-looking strings that many owners have in texts of their own.

    A group of near copies counts for one owner only: of those in it, the one
    that has the string in most groups.
    """
    wide = f"owners >= {COPIED[0]} and repositories >= {COPIED[1]}"
    likely = spread.where(wide).join(each.where(f"kind = {KINDS.index('random')}").select("hash").distinct(), "hash", "left_semi")
    who = F.xxhash64("owner", F.isnull("owner"))
    held = saved(each.join(likely, "hash", "left_semi").select(
        "hash", "text_key", who.alias("who"), F.xxhash64(who, "repository", F.isnull("repository")).alias("place")).distinct(), "spread-secrets")
    if held.isEmpty():
        return held.select("hash")
    texts = docs.select(F.xxhash64("text").alias("doc_id"), "text").join(
        held.select(F.col("text_key").alias("doc_id")).distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    groups = near_duplicates(saved(texts, "spread-texts")).select(F.col("doc_id").alias("text_key"), "component_id")
    placed = saved(held.join(groups, "text_key").select("hash", "component_id", "who", "place").distinct(), "secret-groups")
    strength = placed.select("hash", "who", "component_id").distinct().groupBy("hash", "who").agg(F.count(F.lit(1)).alias("n"))
    owned = placed.join(strength, ["hash", "who"]).groupBy("hash", "component_id").agg(F.max(F.struct("n", "who", "place")).alias("first"))
    return owned.groupBy("hash").agg(
        F.count_distinct("first.who").alias("owners"), F.count_distinct("first.place").alias("repositories")).where(wide).select("hash")


def find_secrets(docs: DataFrame, owner: Column, repository: Column) -> DataFrame:
    """Secrets of every row of ``docs(doc_id, text, ...)``.

    Returns ``doc_id``, ``text_key`` (xxhash64 of the text) and ``secrets``, an
    array of ``(start, kind, end, owners, repositories)`` sorted by start and
    kind, the kinds numbered as in KINDS and positions in code points.  A null
    text counts as empty; a null owner or repository is one of its own; rows
    repeated in the input are repeated in the result.
    """
    found = saved(docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64("text").alias("text_key"), F.coalesce("text", F.lit("")).alias("text"),
        owner.cast("string").alias("owner"), repository.cast("string").alias("repository")).mapInArrow(_search, _FOUND)
        .withColumn("row", F.monotonically_increasing_id()), "secrets")
    each = found.where("size(secrets) > 0").select("row", "text_key", "owner", "repository", F.inline("secrets"))
    spread = (each.groupBy("hash", "owner", "repository").agg(F.lit(1)).groupBy("hash", "owner").agg(F.count(F.lit(1)).alias("n"))
              .groupBy("hash").agg(F.count(F.lit(1)).alias("owners"), F.sum("n").alias("repositories")))
    copied = _copied(docs, each, spread).withColumn("copied", F.lit(True))
    judged = each.join(spread, "hash").join(copied, "hash", "left").where(f"kind < {KINDS.index('random')} or copied is null")
    by_row = judged.groupBy("row").agg(F.sort_array(F.collect_list(
        F.struct("start", "kind", "end", "owners", "repositories"))).alias("all"))
    return found.select("doc_id", "text_key", "row").join(by_row, "row", "left").select(
        "doc_id", "text_key", F.coalesce("all", F.array().cast(by_row.schema["all"].dataType)).alias("secrets"))


def spelled(secrets: Column) -> Column:
    """``kind:start:end`` of every secret, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", F.get(names, s.kind), s.start, s.end)), ",")


def secret_report(docs: DataFrame, owner: Column, repository: Column) -> DataFrame:
    """``find_secrets`` told as counts and text, with ``n_copied``, the certain ones that several owners have."""
    secrets = F.col("secrets")
    certain = F.filter(secrets, lambda s: s.kind < KINDS.index("random"))
    kinds = F.transform(secrets, lambda s: s.kind)
    counts = [(F.size(secrets) - F.size(F.array_remove(kinds, k))).cast("bigint").alias(f"n_{name}") for k, name in enumerate(KINDS)]
    return find_secrets(docs, owner, repository).select(
        "doc_id", *counts, F.sha2(spelled(certain), 256).alias("base_sha256"), spelled(secrets).alias("spans"),
        F.size(F.filter(certain, lambda s: s.owners >= SHARED)).cast("bigint").alias("n_copied"))


def redacted(docs: DataFrame, owner: Column, repository: Column) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by its kind in brackets.

    ``n_chars``, if there is such a column, follows the new text.  A null text stays
    null, repeated rows stay repeated and all other columns stay as they are.
    """
    found = find_secrets(docs, owner, repository).where("size(secrets) > 0").select(
        F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), F.col("secrets").alias("_secrets")).dropDuplicates(["_id", "_key"])
    names = F.array(*[F.lit(f"[{k}]") for k in KINDS])

    def cut(done: Column, s: Column) -> Column:
        """Copy the text up to the secret, unless an earlier one reached into it."""
        return F.when(s.end <= done.end, done).otherwise(F.struct(
            F.concat(done.text, F.when(s.start >= done.end, F.concat(F.substring(
                F.col("text"), done.end + 1, s.start - done.end), F.get(names, s.kind))).otherwise("")).alias("text"), s.end.alias("end")))

    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("end"))
    clean = F.aggregate("_secrets", start, cut, lambda done: F.concat(done.text, F.substring(F.col("text"), done.end + 1, F.lit(2 ** 31 - 1))))
    joined = whole_rows(docs, "doc_id", "text").join(found, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_key")), "left")
    out = joined.withColumn("text", F.when(F.col("_secrets").isNull(), F.col("text")).otherwise(clean))
    own = {c: F.col("_row")[c] for c in docs.columns} | {"text": F.col("text")}
    if "n_chars" in own:
        own["n_chars"] = F.when(F.col("_secrets").isNull(), own["n_chars"]).otherwise(F.char_length("text"))
    return out.select(*[value.alias(c) for c, value in own.items()])
