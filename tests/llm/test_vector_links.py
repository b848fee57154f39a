"""Links between close vectors, on made-up vectors with copies and lone ones."""

import numpy as np
import pytest

from mercatus.llm import cosine


@pytest.fixture(scope="module")
def points():
    rng = np.random.default_rng(3)
    near = rng.normal(size=(12, 8))[rng.integers(0, 12, 300)]
    return cosine.unit(np.concatenate((
        near + 0.1 * rng.normal(size=near.shape), rng.normal(size=(300, 8)),
        np.repeat(near[:1], 40, 0))))


@pytest.mark.parametrize("half", [0, 1, 250, 639])
def test_weights_and_groups_equal_all_pairs(points, half):
    weights = np.arange(len(points)) % 4 + 1
    near = points @ points.T >= 0.95
    np.fill_diagonal(near, False)
    if half:
        near[:half, :half] = near[half:, half:] = False
    linked, label = cosine.link(points[:half] if half else points,
                                points[half:] if half else None, weights, 0.95)
    assert (linked == near @ weights).all()
    reach = near | np.eye(len(points), dtype=bool)
    while (further := reach @ reach).sum() > reach.sum():
        reach = further
    assert ((label[:, None] == label) == reach).all()


def test_cover_deals_every_point_once(points):
    balls = cosine.cover(points, 1.3)
    assert 1 < len(balls) <= len(points) // 16 + 1
    assert sorted(np.concatenate(balls)) == list(range(len(points)))
    for ball in balls:
        away = np.sqrt(((points[ball] - points[ball[0]]) ** 2).sum(1))
        assert (away <= 1.3 + 1e-6).all()
    assert cosine.cover(points, 0.01) == []
    assert [list(x) for x in cosine.cover(points[:1], 0.01)] == [[0]]
    assert [len(x) for x in cosine.cover(points, 2.0)] == [len(points)]


def test_copies_are_found_whatever_the_sign_of_their_zeros(spark):
    """A repeated id and a vector that is null keep their rows."""
    table = spark.createDataFrame(
        [(1, [0.0, 1.0]), (2, [-0.0, 1.0]), (3, [1.0, -0.0]), (4, None),
         (5, [1.0, 0.0]), (5, [1.0, 0.0]), (None, [1.0, 0.0])],
        "vec_id long, embedding array<double>")
    found = cosine.near_vectors(table)
    assert sorted(map(tuple, found.collect()), key=str) == sorted([
        (1, 1, 1, True), (2, 1, 1, False), (3, 2, 3, True), (4, 0, 4, True),
        (5, 2, 3, False), (5, 2, 3, False), (None, 0, None, None)], key=str)
    # Comparing arrays for each step of a sort is slow; hashes come first.
    plan = found._jdf.queryExecution().executedPlan().toString()
    keys = [line for line in plan.splitlines() if "Join [" in line and "vector" in line]
    assert keys and all("Join [xxhash64(vector" in line for line in keys)
