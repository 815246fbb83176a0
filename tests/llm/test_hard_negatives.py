"""Mined negatives against all scores computed one by one."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from climagrid.llm import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, rank string"


def expected(vectors):
    """``vectors``: id -> (label, components)."""
    whole = {i: (label, [math.floor(256 * float(np.float32(x))) for x in v]) for i, (label, v) in vectors.items()}
    out = []
    for a in (i for i in whole if i % 10 == 0):
        score = {i: sum(x * y for x, y in zip(whole[a][1], v)) for i, (_, v) in whole.items() if i != a}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if whole[i][0] == whole[a][0]][:5]:
            fit = [i for i in order if whole[i][0] != whole[a][0]
                   and 80 * score[p] <= 100 * score[i] <= 100 * score[p]][:5]
            out += [(a, p, k + 1, i, score[p], score[i]) for k, i in enumerate(fit)]
    return sorted(out)


def mined(df):
    return sorted(tuple(r) for r in hard_negatives.mine_negatives(df, F.col("vec_id") % 10 == 0).collect())


@pytest.mark.parametrize("at_once", [1, 32])
def test_matches_all_scores(spark, monkeypatch, at_once):
    draw = random.Random(at_once)
    centres = [[draw.gauss(0, 1) for _ in range(6)] for _ in range(4)]
    vectors = {i: (draw.randrange(3), [x + draw.gauss(0, 0.3) for x in draw.choice(centres)]) for i in range(250)}
    for i in range(60, 100):  # many equal vectors
        vectors[i] = (i % 2, centres[0])
    vectors[20] = (0, [])
    vectors[21] = (1, [0.5])
    odd = [(700, None, centres[0]), (710, 1, None), (720, 1, [1.0, None]), (730, 1, [math.nan]), (740, 1, [-math.inf]),
           (None, 1, centres[0]), (5, 9, centres[1])]
    monkeypatch.setattr(hard_negatives, "TREES_AT_ONCE", at_once)
    rows = [(i, *v, "clash") for i, v in vectors.items()] * 2 + [(*r, "") for r in odd]
    assert mined(spark.createDataFrame(rows, SCHEMA).repartition(3)) == expected(vectors)


def test_no_anchor_and_no_rows(spark):
    df = spark.createDataFrame([(1, 1, [1.0], "")], SCHEMA)
    assert mined(df) == mined(df.where("vec_id > 1")) == []


def test_bounds_skip_rows_and_hold():
    draw = np.random.default_rng(5)
    centres = draw.normal(0, 200, (5, 16))
    near = lambda n: np.floor(centres[draw.integers(0, 5, n)] + draw.normal(0, 5, (n, 16)))
    tree = hard_negatives.spanning_tree(np.arange(60), np.zeros(60, int), near(60))
    rows = near(500)
    exact = rows @ tree.vectors.T
    scored = 0
    for k, (found, scores) in enumerate(hard_negatives._scores(
            tree, rows, np.linalg.norm(rows, axis=1), lambda k: 400_000, lambda k: np.inf)):
        assert set(np.flatnonzero(exact[:, k] >= 400_000)) <= set(found)
        assert (scores == exact[found, k]).all()
        scored += len(found)
    assert scored < 0.7 * exact.size
