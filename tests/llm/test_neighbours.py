import numpy as np
import pytest
from pyspark.sql import functions as F

from vitalscope.llm import neighbours

SCHEMA = "vec_id bigint, embedding array<{}>, size string, row string, query_id string"


def plain(ids, vectors, nearest):
    out = set()
    for i, x in zip(ids, vectors):
        if i % 20 == 0:
            scores = (x.astype(float) * vectors.astype(float)).sum(axis=1)
            near = sorted((-s, j) for j, s in zip(ids, scores.tolist()) if j != i)[:nearest]
            out |= {(i, rank + 1, j, -s) for rank, (s, j) in enumerate(near)}
    return out


@pytest.mark.parametrize("kind", ["float", "double"])
def test_nearest_equal_brute_force(spark, kind):
    rng = np.random.default_rng(11)
    ids = rng.permutation(3000).tolist()
    vectors = rng.normal(size=(3000, 24)).astype(np.float32) * rng.lognormal(0, 1, (3000, 1)).astype(np.float32)
    vectors[:900] = vectors[0]  # copies tie
    vectors[900:1500] = vectors[900] + rng.normal(size=(600, 24)) * 1e-4  # closer than rounding can tell
    rows = [(i, v.tolist(), "s", "r", "q") for i, v in zip(ids, vectors)]
    odd = [None, [0.0] * 24, [float("nan")] * 24, [float("inf")] + [1.0] * 23, [None] + [1.0] * 23, []]
    rows += [(10_000 + 20 * i, v, None, None, None) for i, v in enumerate(odd)] + rows[:30] + [(None, [9e9] * 24, None, None, None)]
    table = spark.createDataFrame(rows, SCHEMA.format(kind)).repartition(4)
    for block_bytes in (neighbours.BLOCK_BYTES, 4 * 24 * 100):
        got = neighbours.nearest_neighbours(table, F.col("vec_id") % 20 == 0, block_bytes=block_bytes)
        assert got.columns == ["query_id", "rank", "vec_id", "score"]
        got = [tuple(r) for r in got.collect()]
        assert len(got) == 150 * 20 and set(got) == plain(ids, vectors, 20)


def test_rounding_error_is_bounded():
    rng = np.random.default_rng(3)
    x, y = (neighbours.Rounded(rng.standard_cauchy((200, 70))) for _ in range(2))
    score, error = neighbours.bounds(x, y, slice(None), slice(None))
    assert (np.abs(score - x.vectors @ y.vectors.T) <= error).all()


def test_few_vectors(spark):
    none = spark.createDataFrame([], SCHEMA.format("float"))
    assert neighbours.nearest_neighbours(none, F.col("vec_id") % 20 == 0).count() == 0
    few = spark.createDataFrame([(0, [1.0, 2.0]), (1, [1.0, 0.0]), (2, [5.0]), (20, [2.0])], "vec_id bigint, embedding array<float>")
    got = {tuple(r) for r in neighbours.nearest_neighbours(few, F.col("vec_id") % 20 == 0).collect()}
    assert got == {(0, 1, 1, 1.0), (20, 1, 2, 10.0)}
