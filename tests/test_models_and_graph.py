"""Models meet their held-out targets; PageRank equals a dense brute-force solution."""

from __future__ import annotations

import numpy as np
import pytest

from farebox.plans import graph
from farebox.sources.tables import trips_at
from tests.fixtures import edge_trips, trip


@pytest.fixture(scope="module")
def trips(spark, sf01):
    return trips_at(spark, sf01)


def _dense_pagerank(edges: dict[tuple[int, int], int], damping: float = 0.85) -> dict[int, float]:
    nodes = sorted({u for u, _ in edges} | {v for _, v in edges})
    index = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for (u, v), w in edges.items():
        m[index[v], index[u]] += w
    out = m.sum(axis=0)
    for j in range(n):
        m[:, j] = m[:, j] / out[j] if out[j] > 0 else 1.0 / n
    # Solve (I - d M) r = (1 - d) / n directly.
    r = np.linalg.solve(np.eye(n) - damping * m, np.full(n, (1 - damping) / n))
    return {v: r[index[v]] / r.sum() for v in nodes}


def test_pagerank_matches_a_direct_solve_with_dangling_nodes(spark):
    pairs = [(1, 2), (1, 2), (2, 3), (3, 1), (3, 3), (4, 1), (2, 5), (1, 6)]  # 5 and 6 have no outgoing trips
    rows = [trip(i, "2024-06-01 10:00:00", "2024-06-01 10:10:00", 1, 1, u, v, 5, 0, 6) for i, (u, v) in enumerate(pairs)]
    got = {r.zone_id: r.rank for r in graph.zone_flow_pagerank(edge_trips(spark, rows)).collect()}
    edges: dict[tuple[int, int], int] = {}
    for p in pairs:
        edges[p] = edges.get(p, 0) + 1
    want = _dense_pagerank(edges)
    assert got.keys() == want.keys()
    for k in want:
        assert abs(got[k] - want[k]) < 1e-9


def test_pagerank_on_the_trip_table(spark, sf001):
    trips = trips_at(spark, sf001)
    got = {r.zone_id: r.rank for r in graph.zone_flow_pagerank(trips).collect()}
    counts = trips.groupBy("PULocationID", "DOLocationID").count().collect()
    want = _dense_pagerank({(r.PULocationID, r.DOLocationID): r["count"] for r in counts})
    assert got.keys() == want.keys()
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for k in want:
        assert abs(got[k] - want[k]) < 1e-8
