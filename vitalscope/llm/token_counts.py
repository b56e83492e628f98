"""Token counts of whole texts without making the tokens.

A byte-level tokenizer first cuts a text into pre-tokens and then each of them
into pieces, always the same ones.  So the pieces of every distinct pre-token
are counted once, looked up for the pre-tokens of each document and summed.
Pre-tokens are found and told apart with NumPy over many documents at once; a
task keeps the piece counts it has found for the texts that follow.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vitalscope.llm.words import hash_runs, slices

#: Piece counts that a task keeps at most; beyond that it starts anew.
KEPT = 4_000_000

_LETTER, _NUMBER, _OTHER, _SPACE = range(4)
_ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """Letter, number, white space or other for every code point."""
    out = np.full(0x110000, _OTHER, np.uint8)
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for kind, pattern in ((_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+"), (_SPACE, r"\s+")):
        for run in regex.finditer(pattern, every):
            out[ord(run[0][0]):ord(run[0][-1]) + 1] = kind
    return out


def pretokens(chars: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Where pre-tokens start in texts that start at ``first`` (non-empty, in order).

    A pre-token is a run of letters, of numbers or of other marks with one space
    before it if there is one, an English ending such as 's, or white space.
    """
    kind = _classes()[chars]
    edge = np.zeros(len(chars) + 4, bool)
    edge[first] = edge[len(chars):] = True
    start = edge[:len(chars)].copy()
    start[1:] |= kind[1:] != kind[:-1]
    after = np.flatnonzero(start & ~edge[:len(chars)] & (kind != _SPACE))
    after = after[kind[after - 1] == _SPACE]
    start[after - 1] = True
    start[after[chars[after - 1] == 32]] = False
    quotes = np.flatnonzero((chars == 39) & start)
    padded = np.concatenate([chars, np.zeros(3, chars.dtype)])
    for ending in _ENDINGS:
        n = len(ending)
        hit = quotes
        for k, letter in enumerate(ending, 1):
            hit = hit[(padded[hit + k] == ord(letter)) & ~edge[hit + k]]
        start[hit + 1] = False
        hit = hit[hit + n + 1 < len(chars)]
        start[hit + n + 1] = True
    return np.flatnonzero(start)


class PieceCounts:
    """Pieces of the pre-tokens seen so far, by hash."""

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        said = json.loads(tokenizer)
        kind = said.get("pre_tokenizer") or {}
        if kind.get("type") != "ByteLevel" or kind.get("add_prefix_space") or not kind.get("use_regex", True) or said.get("normalizer"):
            raise ValueError("Only byte-level tokenizers without a normalizer can be counted by pre-token.")
        self.added = [t["content"] for t in said.get("added_tokens", [])]
        plain = [i for i in range(256) if 33 <= i <= 126 or 161 <= i <= 172 or i >= 174]
        self.letters = {i: i for i in plain} | {i: 256 + k for k, i in enumerate(i for i in range(256) if i not in plain)}
        self.hashes, self.pieces = np.empty(0, np.uint64), np.empty(0, np.int32)

    def count(self, text: str) -> int:
        return len(self.tokenizer.model.tokenize(text.encode().decode("latin-1").translate(self.letters)))

    def of(self, hashes: np.ndarray, text: str, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Pieces of every ``text[starts[i]:ends[i]]``, whose hashes are distinct and sorted."""
        at = np.searchsorted(self.hashes, hashes)
        known = at < len(self.hashes)
        known[known] = self.hashes[at[known]] == hashes[known]
        out = np.empty(len(hashes), np.int32)
        out[known] = self.pieces[at[known]]
        new = np.flatnonzero(~known)
        out[new] = [self.count(text[a:b]) for a, b in zip(starts[new].tolist(), ends[new].tolist())]
        if len(self.hashes) + len(new) > KEPT:
            self.hashes, self.pieces = hashes, out
        else:
            self.hashes = np.insert(self.hashes, at[new], hashes[new])
            self.pieces = np.insert(self.pieces, at[new], out[new])
        return out


#: One for each tokenizer that a worker process has used.
_counts = lru_cache(maxsize=2)(PieceCounts)


def _count(batches: Iterator[pa.RecordBatch], tokenizer: str) -> Iterator[pa.RecordBatch]:
    known = _counts(tokenizer)
    for batch in slices(batches):
        column = batch.column("text").fill_null("")
        texts = column.to_pylist()
        whole = np.zeros(len(texts), bool)
        for added in known.added:
            whole |= pc.match_substring(column, added).to_numpy(zero_copy_only=False)
        total = np.zeros(len(texts), np.int64)
        for i in np.flatnonzero(whole):
            total[i] = len(known.tokenizer.encode(texts[i], add_special_tokens=False))
            texts[i] = ""
        sizes = np.array([len(t) for t in texts])
        full = np.flatnonzero(sizes)
        if len(full):
            text = "".join(texts)
            chars = np.frombuffer(text.encode("utf-32-le"), np.uint32)
            first = np.cumsum(sizes) - sizes
            starts = pretokens(chars, first[full])
            ends = np.append(starts[1:], len(chars))
            hashes, one, each = np.unique(hash_runs(chars, starts, ends), return_index=True, return_inverse=True)
            pieces = known.of(hashes, text, starts[one], ends[one])[each]
            total[full] += np.add.reduceat(pieces, np.searchsorted(starts, first[full]), dtype=np.int64)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), pa.array(total)], ["doc_id", "n_bytes", "n_tokens"])


def token_counts(docs: DataFrame, tokenizer_path: str, limit: int = 512) -> DataFrame:
    """Tokens of every row of ``docs(doc_id, text, ...)`` under a byte-level tokenizer file.

    Returns ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``
    (more than ``limit`` tokens).  No begin or end tokens are added; strings of
    special tokens inside a text count as one token each.  A null text is empty
    and has 0 tokens; repeated rows are counted alike and other columns ignored.
    The file is read once here and sent to the tasks.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = file.read()
    slim = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text",
                       F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"))
    return slim.mapInArrow(partial(_count, tokenizer=tokenizer), "doc_id bigint, n_bytes bigint, n_tokens bigint").withColumn(
        "over_limit", F.col("n_tokens") > limit)
