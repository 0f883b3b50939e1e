"""All vectors are made up for the tests."""

import math

import numpy as np
import pytest

from cardlake.llm.hard_negatives import hard_negatives

VECTORS = "vec_id long, label int, embedding array<float>, rank int, block int"


def plain_negatives(rows, step=100, positives=5, negatives=5):
    """Every anchor against every row, by the definition."""
    usable = {i: (label, [math.floor(256 * float(np.float32(x))) for x in vector]) for i, label, vector in rows
              if None not in (i, label, vector) and all(x is not None and math.isfinite(x) for x in vector)}
    found = []
    for anchor, (label, own) in usable.items():
        if anchor % step:
            continue
        scored = sorted((-sum(a * b for a, b in zip(own, vector)), i, other) for i, (other, vector) in usable.items()
                        if i != anchor)
        for match, i, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [s for s in scored if s[2] != label and -80 * match <= -100 * s[0] <= -100 * match][:negatives]
            found += [(anchor, i, rank, j, -match, -score) for rank, (score, j, _) in enumerate(fits, 1)]
    return sorted(found)


def clustered(seed, count, width=8, labels=3):
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(6, width))
    return [(i, int(draw.integers(labels)), [float(x) for x in (
        centres[draw.integers(6)] + draw.normal(size=width) * draw.choice([0.0, 0.02, 0.5])) * draw.choice([0.1, 0.4])])
        for i in range(count)]


@pytest.mark.parametrize("step,block_rows", [(10, 1 << 16), (3, 40)])
def test_equals_scoring_every_row(spark, step, block_rows):
    rows = clustered(step, 700)
    table = spark.createDataFrame([(*r, 0, 0) for r in rows], VECTORS)
    found = sorted(tuple(r) for r in hard_negatives(table, step, block_rows=block_rows).collect())
    assert found == plain_negatives(rows, step) and found


def test_sample_table(spark, sf001):
    rows = [(r.vec_id, r.label, r.embedding) for r in spark.read.parquet(f"{sf001}/embeddings.parquet").collect()]
    found = hard_negatives(spark.read.parquet(f"{sf001}/embeddings.parquet"))
    assert sorted(tuple(r) for r in found.collect()) == plain_negatives(rows)


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = ([(i, i % 2, [0.5, 0.5]) for i in range(0, 400, 5)]
            + [(1, None, [1.0, 1.0]), (2, 0, None), (None, 1, [1.0, 1.0]), (3, 0, [nan, 1.0]), (4, 1, [inf, 1.0]),
               (6, 0, [None, 1.0]), (7, 1, [0.6]), (8, 1, []), (9, 0, [-0.5, -0.5]), (500, 7, [0.5, 0.5]),
               (600, 1, [0.0, 0.0]), (700, 0, [3000.0, 1.0]), (11, 1, [2900.0, 5.0]), (12, 0, [3000.0, 2.0])])
    table = spark.createDataFrame([(*r, 0, 0) for r in rows], VECTORS)
    expected = plain_negatives([(i, label, v if v is None else (v + [0.0, 0.0])[:2]) for i, label, v in rows])
    assert sorted(tuple(r) for r in hard_negatives(table.unionAll(table)).collect()) == expected
    assert hard_negatives(table.limit(0)).count() == 0
    assert hard_negatives(table.where("vec_id = 1")).count() == 0
    assert hard_negatives(spark.createDataFrame([(0, 0, [1e30], 0, 0), (1, 0, [1e30], 0, 0), (2, 1, [1e30], 0, 0)],
                                                VECTORS)).count() == 1
