"""Hard negatives against a plain comparison of all pairs."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from farebox.llm import hard_negatives as mined

SCHEMA = "vec_id long, embedding array<float>, label int, id string, part long"


def expected(rows: list[tuple]) -> set[tuple]:
    whole = {}
    for i, x, label, *_ in sorted((r for r in rows if r[0] is not None and r[1] is not None and r[2] is not None), key=lambda r: (r[0], r[2])):
        if all(v is not None and math.isfinite(v) for v in x):
            whole.setdefault(i, ([math.floor(256 * float(np.float32(v))) for v in x], label))
    result = set()
    for a in (i for i in whole if i % 50 == 0):
        scored = sorted((-sum(p * q for p, q in zip(whole[a][0], x)), i) for i, (x, _) in whole.items() if i != a)
        for s, p in [(-s, i) for s, i in scored if whole[i][1] == whole[a][1]][:5]:
            fits = [(-t, i) for t, i in scored if whole[i][1] != whole[a][1] and 50 * s <= -100 * t <= 95 * s]
            result |= {(a, p, rank, i, s, t) for rank, (t, i) in enumerate(fits[:3], 1)}
    return result


@pytest.fixture(scope="module")
def rows():
    """Made-up clusters of vectors, with copies, ties, odd lengths, missing parts and values out of the usual range."""
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((6, 64)) / 8
    vectors = [(centres[i % 6] + rng.standard_normal(64) / 16).tolist() for i in range(600)]
    rows = [(i, v, (i * 7) % 4, "x", 1) for i, v in enumerate(vectors)]
    rows += [(600 + i, vectors[50], i % 4, None, None) for i in range(120)]
    rows += [(800, None, 1), (801, [None] * 64, 1), (802, [math.nan] + [0.1] * 63, 1), (803, [math.inf] * 64, 2), (804, vectors[1], None)]
    rows += [(None, vectors[2], 1), (850, vectors[3][:40], 1), (851, vectors[3] + [0.5, 0.2], 2), (900, [], 1), (901, [0.0] * 64, 1), (950, [3e4] * 64, 3), (951, [4e4] * 64, 2)]
    return [(*r, None, None)[:5] for r in rows]


def test_equals_all_pairs(spark, rows):
    found = mined.hard_negatives(spark.createDataFrame(rows, SCHEMA))
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) and set(got) == expected(rows)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]


def test_repeated_rows_count_once(spark, rows):
    twice = mined.hard_negatives(spark.createDataFrame(rows + rows[:300], SCHEMA)).collect()
    assert {tuple(r) for r in twice} == expected(rows) and len(twice) == len(expected(rows))


def test_no_vectors(spark):
    assert mined.hard_negatives(spark.createDataFrame([], SCHEMA)).count() == 0


def test_intervals_hold_the_true_product_and_spare_most_vectors(monkeypatch):
    rng = np.random.default_rng(2)
    near = rng.integers(-5, 6, (200, 128)) + 40 * np.sign(rng.standard_normal(128)).astype(np.int64)
    vectors = np.concatenate([near, rng.integers(-60, 60, (2000, 128))])
    table = pa.table({"id": np.arange(len(vectors)), "label": np.ones(len(vectors), np.int64), "x": pa.array(vectors.tolist(), pa.list_(pa.int64()))})
    part = mined.Part(pa.Table.from_batches(mined._codes(128)(table.combine_chunks().to_batches())), 128)
    for anchor in vectors[::100]:
        low, high = part.bounds(anchor)
        true = vectors @ anchor
        assert (low <= true).all() and (true <= high).all()
    scored, plainly = [], mined.Part.scores
    monkeypatch.setattr(mined.Part, "scores", lambda self, anchor, at: scored.append(len(at)) or plainly(self, anchor, at))
    at, scores = mined._best_in(part, vectors[0], np.arange(1, len(vectors)), part.bounds(vectors[0]), 5, -np.inf, np.inf)
    assert sorted(scores) == sorted(vectors[1:] @ vectors[0])[-5:] and sum(scored) < 0.2 * len(vectors)


def test_positives_of_an_anchor_share_the_scoring_of_its_negatives(monkeypatch):
    vectors = np.random.default_rng(4).integers(-60, 60, (5000, 64))
    table = pa.table({"id": np.arange(5000), "label": np.arange(5000) % 10, "x": pa.array(vectors.tolist(), pa.list_(pa.int64()))})
    part = mined.Part(pa.Table.from_batches(mined._codes(64)(table.combine_chunks().to_batches())), 64)
    anchor, bounds = {"id": 0, "label": 0}, part.bounds(vectors[0])
    anchor["positives"] = [{"id": i, "score": s} for *_, i, s in mined._positives(5)(part, anchor, vectors[0], bounds)]
    scored, plainly = [], mined.Part.scores
    monkeypatch.setattr(mined.Part, "scores", lambda self, anchor, at: scored.append(len(at)) or plainly(self, anchor, at))
    assert len(list(mined._negatives(3, (50, 95))(part, anchor, vectors[0], bounds))) == 15
    assert sum(scored) < len(vectors)
