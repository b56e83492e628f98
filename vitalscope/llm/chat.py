"""Turn plain transcripts into chats with roles.

Transcripts mark speakers in many ways and sometimes not at all.  A hidden
Markov model reads one line after another: its states say who speaks and
whether the line begins a turn, and it observes the speaker marker, a blank line
before, a question and the length.  Its most probable path (Viterbi) gives the
turns, which are then written in one canonical form.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROLES = ("system", "user", "assistant")
#: Names that speakers go by at the start of a line.
MARKERS = {
    "system": ("system", "instructions"),
    "user": ("user", "human", "customer", "q"),
    "assistant": ("assistant", "ai", "bot", "agent", "a"),
}
#: Pairs of a role and whether a line begins a turn.
STATES = 2 * len(ROLES)
SYMBOLS = 64

_NAMES = {name: role for role, names in enumerate(MARKERS.values(), 1) for name in names}
_MARKER = re.compile(r"\s*(?:[\[*#<]+\s*)?(" + "|".join(sorted(_NAMES, key=len, reverse=True)) + r")\s*(?:[\]*>]+\s*)?[:>\]]\s*", re.IGNORECASE | re.ASCII)
_CHAT = "turns array<struct<role:string,text:string>>"


class RoleModel(NamedTuple):
    """Logarithms of the chances to start in, move between and show."""

    start: np.ndarray
    move: np.ndarray
    show: np.ndarray


def observe(lines: list[str]) -> tuple[list[int], list[int]]:
    """Numbers of the lines with text, and what each of them shows."""
    at, shown, blank = [], [], 1
    for i, line in enumerate(lines):
        text = line.strip()
        if text:
            marker = _MARKER.match(line)
            name = _NAMES[marker[1].lower()] if marker else 0
            length = min(3, len(text) // 60)
            at.append(i)
            shown.append(((name * 2 + blank) * 2 + text.endswith("?")) * 4 + length)
        blank = int(not text)
    return at, shown


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        seen = Counter()
        for text, states in zip(batch.column("text").to_pylist(), batch.column("states").to_pylist()):
            at, shown = observe((text or "").split("\n"))
            before = None
            for i, symbol in zip(at, shown):
                if states is None or i >= len(states) or states[i] is None:
                    before = None
                    continue
                seen["show", states[i], symbol] += 1
                seen[("start", 0, states[i]) if i == at[0] else ("move", before, states[i])] += 1
                before = states[i]
        keys = [k for k in seen if k[1] is not None]
        yield pa.RecordBatch.from_arrays([pa.array([k[j] for k in keys], t) for j, t in enumerate((pa.string(), pa.int32(), pa.int32()))]
                                         + [pa.array([seen[k] for k in keys], pa.int64())], ["kind", "i", "j", "n"])


def fit(transcripts: DataFrame) -> RoleModel:
    """Count starts, moves and observations over labelled ``transcripts(text, states)``.

    ``states`` has a number for every line: twice the role's place in ROLES, and
    one more where a turn begins.  Unlabelled lines are skipped.
    """
    counts = transcripts.select("text", F.col("states").cast("array<int>").alias("states")).mapInArrow(
        _examples, "kind string, i int, j int, n bigint").groupBy("kind", "i", "j").agg(F.sum("n").alias("n")).collect()
    tables = {"start": np.ones((1, STATES)), "move": np.ones((STATES, STATES)), "show": np.zeros((STATES, SYMBOLS))}
    for r in counts:
        tables[r.kind][r.i, r.j] += r.n
    # What a line shows counts feature by feature, so that unseen combinations are judged by their parts.
    parts = tables["show"].reshape(STATES, 4, 2, 2, 4)
    show = np.zeros_like(parts)
    for axis in range(1, 5):
        each = parts.sum(tuple(a for a in range(1, 5) if a != axis), keepdims=True) + 1
        show += np.log(each / each.sum(axis, keepdims=True))
    start, move = (np.log(tables[k] / tables[k].sum(1, keepdims=True)) for k in ("start", "move"))
    return RoleModel(start[0], move, show.reshape(STATES, SYMBOLS))


def viterbi(shown: list[int], model: RoleModel) -> list[int]:
    """Most probable states behind what the lines show."""
    if not shown:
        return []
    best, back = model.start + model.show[:, shown[0]], []
    for symbol in shown[1:]:
        paths = best[:, None] + model.move
        back.append(paths.argmax(0))
        best = paths.max(0) + model.show[:, symbol]
    path = [int(best.argmax())]
    for came_from in reversed(back):
        path.append(int(came_from[path[-1]]))
    return path[::-1]


def turns(text: str, model: RoleModel) -> list[dict]:
    """Roles and texts of one transcript, without the speaker markers."""
    lines = text.split("\n")
    at, shown = observe(lines)
    found: list[tuple[int, list[str]]] = []
    states = dict(zip(at, viterbi(shown, model)))
    for i, line in enumerate(lines):
        state = states.get(i)
        if state is not None and (state % 2 or not found or found[-1][0] != state // 2):
            marker = _MARKER.match(line)
            found.append((state // 2, [line[marker.end():] if marker else line]))
        elif found:
            found[-1][1].append(line)
    return [{"role": ROLES[role], "text": "\n".join(own).strip()} for role, own in found]


def _parse(batches: Iterator[pa.RecordBatch], model: RoleModel) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
    for batch in batches:
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), pa.array([turns(t or "", model) for t in batch.column("text").to_pylist()], kind)],
                                         ["conv_id", "turns"])


def chats(transcripts: DataFrame, model: RoleModel) -> DataFrame:
    """Chats of ``transcripts(conv_id, text, ...)``: ``conv_id``, ``turns``, ``n_turns`` and ``chat``.

    ``chat`` has every turn as ``<|role|>``, its text and ``<|end|>``.  A null or
    empty transcript has no turns; repeated rows are parsed alike; other columns
    are ignored.
    """
    parsed = transcripts.select(F.col("conv_id").cast("bigint").alias("conv_id"), "text").mapInArrow(
        partial(_parse, model=model), f"conv_id bigint, {_CHAT}")
    lines = F.transform("turns", lambda t: F.concat(F.lit("<|"), t.role, F.lit("|>\n"), t.text, F.lit("\n<|end|>\n")))
    return parsed.withColumn("n_turns", F.size("turns").cast("bigint")).withColumn("chat", F.array_join(lines, ""))
