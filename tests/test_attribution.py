"""TreeSHAP values against brute-force Shapley values and the model."""

import itertools
import math
import random

import numpy as np

from mercatus.functions.treeshap import ensemble_shap, tree_leaves


def _tree():
    # Root splits on feature 0, its left child on feature 1 and its right
    # child again on feature 0 (covers are made up for the test).
    return {
        0: dict(prediction=0, cover=10, left=1, right=2, feature=0,
                threshold=0.5),
        1: dict(prediction=0, cover=6, left=3, right=4, feature=1,
                threshold=1.0),
        2: dict(prediction=0, cover=4, left=5, right=6, feature=0,
                threshold=2.0),
        3: dict(prediction=1.0, cover=2, left=-1, right=-1, feature=-1,
                threshold=0),
        4: dict(prediction=3.0, cover=4, left=-1, right=-1, feature=-1,
                threshold=0),
        5: dict(prediction=-2.0, cover=1, left=-1, right=-1, feature=-1,
                threshold=0),
        6: dict(prediction=5.0, cover=3, left=-1, right=-1, feature=-1,
                threshold=0),
    }


def _expected(nodes, x, known, nid=0):
    node = nodes[nid]
    if node["left"] < 0:
        return node["prediction"]
    left, right = node["left"], node["right"]
    if node["feature"] in known:
        go = left if x[node["feature"]] <= node["threshold"] else right
        return _expected(nodes, x, known, go)
    return (nodes[left]["cover"] * _expected(nodes, x, known, left)
            + nodes[right]["cover"] * _expected(nodes, x, known, right)) \
        / node["cover"]


def _brute_shapley(nodes, x, m):
    phi = np.zeros(m)
    for i in range(m):
        others = [j for j in range(m) if j != i]
        for size in range(m):
            for s in itertools.combinations(others, size):
                w = math.factorial(size) * math.factorial(m - size - 1) \
                    / math.factorial(m)
                phi[i] += w * (_expected(nodes, x, set(s) | {i})
                               - _expected(nodes, x, set(s)))
    return phi


def test_tree_shap_matches_brute_force():
    nodes = _tree()
    rng = random.Random(3)
    xs = np.array([[rng.uniform(-1, 3), rng.uniform(0, 2), rng.uniform(0, 1)]
                   for _ in range(40)])
    phi, base = ensemble_shap(xs, [tree_leaves(nodes)], [1.0])
    for row, got in zip(xs, phi):
        want = _brute_shapley(nodes, row, 3)
        assert np.allclose(got, want, atol=1e-12)
        assert math.isclose(got.sum() + base,
                            _expected(nodes, row, {0, 1, 2}), abs_tol=1e-12)
