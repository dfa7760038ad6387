"""Hard negatives against a brute-force search, and the curve that orders the blocks.  All vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from terrace.llm import hard_negatives

SCHEMA = "vec_id long, label int, vector array<long>, id string, block int, score long"


def test_neighbours_on_the_curve_are_neighbours_in_space():
    cells = np.array(np.unravel_index(np.arange(16**3), (16, 16, 16))).T
    places = hard_negatives.hilbert_place(cells, 4)
    assert sorted(places) == list(range(16**3))
    assert (np.abs(np.diff(cells[np.argsort(places)], axis=0)).sum(1) == 1).all()


def brute_force(rows: list[tuple], anchors: set[int]) -> list[tuple]:
    rows = {(i, label, tuple(v)) for i, label, v in rows if i is not None and label is not None and v is not None and None not in v}
    found = []
    for i, label, vector in (r for r in rows if r[0] in anchors):
        scored = sorted((-sum(a * b for a, b in zip(vector, v, strict=False)), j, own) for j, own, v in rows if j != i)
        for positive, j, _ in [r for r in scored if r[2] == label][:5]:
            fits = [r for r in scored if r[2] != label and 80 * -positive <= 100 * -r[0] <= 100 * -positive][:5]
            found += [(i, j, k + 1, n, -positive, -score) for k, (score, n, _) in enumerate(fits)]
    return sorted(found)


@pytest.mark.parametrize("size", [1, 60, 2**25])
def test_equals_brute_force(spark, monkeypatch, size):
    """With clusters, ties, repeated and odd rows, several groups of anchors and numbers beyond exact floating point."""
    monkeypatch.setattr(hard_negatives, "BLOCK_BITS", 4)
    monkeypatch.setattr(hard_negatives, "GROUP", 16)
    monkeypatch.setattr(hard_negatives, "CELLS", 100)
    rng = np.random.default_rng(1)
    centres = rng.integers(-9, 10, (6, 8))
    rows = [(i, int(rng.integers(3)), [int(x) * size for x in centres[i % 6] + rng.integers(-2, 3, 8)]) for i in range(700)]
    rows += [rows[0], rows[20], rows[21], (701, None, [1] * 8), (702, 1, None), (703, 1, [1, None]), (None, 1, [1] * 8), (704, 2, [size, size]), (705, 0, [])]
    df = spark.createDataFrame([(*r, "x", 1, 2) for r in rows], SCHEMA)
    found = hard_negatives.mine_negatives(df, "vec_id", "label", "vector", F.col("vec_id") % 20 == 0)
    assert sorted(map(tuple, found.collect())) == brute_force(rows, set(range(0, 720, 20)))


def test_empty_table_and_no_anchor(spark):
    df = spark.createDataFrame([(1, 1, [1, 2], "x", 1, 2)], SCHEMA)
    assert hard_negatives.mine_negatives(df.filter("false"), "vec_id", "label", "vector", F.lit(True)).count() == 0
    assert hard_negatives.mine_negatives(df, "vec_id", "label", "vector", F.lit(False)).count() == 0
    assert hard_negatives.mine_negatives(df, "vec_id", "label", "vector", F.lit(True)).count() == 0
