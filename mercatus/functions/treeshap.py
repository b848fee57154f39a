"""Exact path-dependent SHAP values for a tree ensemble, evaluated on
batches of rows with NumPy (Lundberg, Erion and Lee, 2018).

For one leaf with value v, let P be the distinct features split on along
its path.  For feature j in P, z_j is the product of the cover fractions of
the path's splits on j, and o_j(x) is 1 when x takes every one of those
splits.  Restricted to this leaf, feature i in P receives

    v * (o_i - z_i) * sum_k  k! (d-k-1)! / d!  *  [t^k] prod_{j != i} (z_j + o_j t)

with d = |P|; features not on the path receive nothing.  Because o is 0/1,
the value depends only on the bit pattern of (o_j), so each leaf keeps a
table of 2^d rows and a batch is scored by computing every row's pattern and
gathering.  Summing over leaves and trees (with tree weights) gives the SHAP
values; their sum plus the expected value is the ensemble output.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import factorial

import numpy as np


@dataclass
class Leaf:
    features: np.ndarray        # distinct features on the path, shape (d,)
    conditions: list            # per feature: list of (threshold, go_left)
    table: np.ndarray           # (2^d, d) contributions per bit pattern
    weight_value: float         # leaf value x product of all cover fractions


def _shapley_weights(d: int) -> np.ndarray:
    return np.array([factorial(k) * factorial(d - k - 1) / factorial(d)
                     for k in range(d)])


def _leaf_table(value: float, z: np.ndarray) -> np.ndarray:
    d = len(z)
    if d == 0:
        return np.zeros((1, 0))
    w = _shapley_weights(d)
    taken = (np.arange(2 ** d)[:, None] >> np.arange(d)) & 1
    table = np.empty((2 ** d, d))
    for i in range(d):
        # Coefficients of the product over the other features, all patterns at once.
        poly = np.ones((2 ** d, 1))
        for j in range(d):
            if j != i:
                poly = np.pad(poly * z[j], ((0, 0), (0, 1))) + np.pad(
                    poly * taken[:, j:j + 1], ((0, 0), (1, 0)))
        table[:, i] = value * (taken[:, i] - z[i]) * (poly @ w)
    return table


def tree_leaves(nodes: dict[int, dict]) -> list[Leaf]:
    """Leaves of one tree from ``{id: node}`` with keys prediction, cover,
    left, right (-1 for a leaf), feature and threshold (rows with
    ``feature <= threshold`` go left).  The root has id 0."""
    leaves: list[Leaf] = []

    def walk(nid: int, path: list):
        node = nodes[nid]
        if node["left"] < 0:
            feats: list[int] = []
            conds: dict[int, list] = {}
            z: dict[int, float] = {}
            for feat, thr, left, frac in path:
                if feat not in conds:
                    feats.append(feat)
                    conds[feat] = []
                    z[feat] = 1.0
                conds[feat].append((thr, left))
                z[feat] *= frac
            zs = np.array([z[f] for f in feats])
            leaves.append(Leaf(np.array(feats, dtype=int),
                               [conds[f] for f in feats],
                               _leaf_table(node["prediction"], zs),
                               node["prediction"] * float(np.prod(zs))))
            return
        cover = node["cover"]
        for child, left in ((node["left"], True), (node["right"], False)):
            frac = nodes[child]["cover"] / cover if cover > 0 else 0.0
            walk(child, path + [(node["feature"], node["threshold"], left,
                                 frac)])

    walk(0, [])
    return leaves


def ensemble_shap(x: np.ndarray, trees: list[list[Leaf]],
                  weights: list[float], scale: float = 1.0
                  ) -> tuple[np.ndarray, float]:
    """SHAP values (rows x features) of ``scale * sum_t w_t tree_t(x)`` and
    the expected value of that output."""
    # One array for each feature: rows are compared and added up in order.
    columns = np.ascontiguousarray(x.T)
    phi = np.zeros(columns.shape, dtype=float)
    expected = 0.0
    for leaves, w in zip(trees, weights):
        # Leaves of a tree share most of the splits on their paths.
        taken: dict[tuple, np.ndarray] = {}
        for leaf in leaves:
            expected += w * leaf.weight_value
            if len(leaf.features) == 0:
                continue
            pattern = np.zeros(columns.shape[1], dtype=np.int32)
            for b, (feat, conds) in enumerate(zip(leaf.features,
                                                  leaf.conditions)):
                ok = None
                for thr, left in conds:
                    side = taken.get((feat, thr, left))
                    if side is None:
                        col = columns[feat]
                        side = (col <= thr) if left else (col > thr)
                        taken[feat, thr, left] = side
                    ok = side if ok is None else ok & side
                pattern += np.multiply(ok, 1 << b, dtype=np.int32)
            pattern = pattern.astype(np.intp)
            for feat, share in zip(leaf.features, (w * leaf.table).T.copy()):
                phi[feat] += share.take(pattern)
    return scale * phi.T, scale * expected
