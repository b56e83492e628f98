import random

from vitalscope.llm.components import components


def test_components_equal_a_plain_union_find(spark):
    rng = random.Random(5)
    links = [(i, i + 1) for i in range(100, 140)]  # a chain
    links += [(500, i) for i in range(501, 560)]  # a star
    links += [(rng.randrange(1000, 1100), rng.randrange(1000, 1100)) for _ in range(60)]
    links += [(7, 7), (3, 2), (3, 2), (None, 4)]
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in links:
        if a is not None and a != b:
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
    got = components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert len(got) == len({r.node for r in got})
    assert {r.node: r.component for r in got} == {x: root(x) for x in parent}


def test_no_links_give_no_components(spark):
    assert components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0
