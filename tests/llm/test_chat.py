import random
from itertools import product

import numpy as np

from vitalscope.llm import chat

SCHEMA = "conv_id bigint, text string, states array<int>, turns string"
NAMES = {"system": ["System: "], "user": ["User: ", "**Human**: ", "[Q] : "], "assistant": ["Assistant: ", "AI> ", "bot : "]}


def made_up(rng):
    """A transcript made up for the test; some turns lack a speaker marker."""
    lines, states, turns = [], [], []
    roles = ["system"] * (rng.random() < 0.3) + ["user", "assistant"] * rng.randrange(1, 5)
    for k, role in enumerate(roles):
        text = [" ".join(["word"] * rng.randrange(2, 9 if role == "user" else 40)) + "?" * (role == "user") for _ in range(rng.choice([1, 1, 2]))]
        turns.append((role, "\n".join(text)))
        marked = k == 0 or rng.random() < 0.85
        text[0] = (rng.choice(NAMES[role]) if marked else "") + text[0]
        lines += [""] * (k > 0) + text
        states += [None] * (k > 0) + [2 * chat.ROLES.index(role) + (j == 0) for j in range(len(text))]
    return "\n".join(lines), states, turns


def test_roles_of_held_out_transcripts(spark):
    rng = random.Random(9)
    made = [made_up(rng) for _ in range(400)]
    docs = spark.createDataFrame([(i, t, s, None) for i, (t, s, _) in enumerate(made)], SCHEMA)
    odd = spark.createDataFrame([(900, None, None, None), (901, " \n", None, None), (None, "User: hi", None, None)], SCHEMA)
    model = chat.fit(docs.where("conv_id % 2 = 0").union(odd))
    got = {r.conv_id: r for r in chat.chats(docs.union(odd), model).collect()}
    right = [[tuple(t) for t in got[i].turns] == made[i][2] for i in range(1, 400, 2)]
    assert sum(right) >= 0.95 * len(right)
    assert got[900].n_turns == got[901].n_turns == 0 and got[900].chat == ""
    assert got[None].chat == "<|user|>\nhi\n<|end|>\n"
    assert chat.chats(docs.limit(0), chat.fit(docs.limit(0))).count() == 0


def test_viterbi_finds_the_best_of_all_paths():
    rng = np.random.default_rng(2)
    model = chat.RoleModel(rng.random(6), rng.random((6, 6)), rng.random((6, 64)))
    shown = [3, 60, 7, 7]

    def worth(path):
        return model.start[path[0]] + sum(model.show[s, o] for s, o in zip(path, shown)) + sum(model.move[a, b] for a, b in zip(path, path[1:]))

    assert chat.viterbi(shown, model) == list(max(product(range(6), repeat=4), key=worth))


def test_markers_take_linear_time():
    """Lines made up for the test, on which a careless pattern would run for minutes."""
    gap = " " * 1_000_000
    for line in (gap + "word", "user" + gap + "word", "[" * 500_000 + "word", "user" + "]" * 500_000 + gap):
        assert len(chat.observe([line])[0]) == 1
    assert [bool(chat._MARKER.match(x)) for x in ("[user] : hi", "AI> hi", "** Bot **: hi", "user hi", "<<human>> hi")] == [True, True, True, False, True]
