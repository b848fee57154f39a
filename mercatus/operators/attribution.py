"""Per-order feature attributions of the saved boosted model.

The model's trees (bounded by its configuration) are read once and shipped
with the function; ``mapInPandas`` then scores Arrow batches of the feature
table on the executors, so the work is spread over all partitions and no row
passes through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from ..functions.boosting import Tree
from ..functions.treeshap import Leaf, ensemble_shap, tree_leaves

ATTRIBUTION_SCHEMA = ("order_id string, feature string, feature_value double, "
                      "attribution double, base_value double")


def prepare_trees(trees: list[Tree]) -> list[list[Leaf]]:
    out = []
    for tree in trees:
        nodes = {i: {"prediction": float(tree.value[i]),
                     "cover": float(tree.cover[i]),
                     "left": 2 * i + 1 if f >= 0 else -1, "right": 2 * i + 2,
                     "feature": int(f), "threshold": float(tree.threshold[i])}
                 for i, f in enumerate(tree.feature)}
        out.append(tree_leaves(nodes))
    return out


def attributions(table: DataFrame, model: list[Tree], features: Sequence[str],
                 key: str = "order_id") -> DataFrame:
    """Long table of SHAP values in log-odds: one row per key and feature,
    with the feature's value and the model's expected log-odds."""
    trees = prepare_trees(model)
    names = list(features)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if pdf.empty:
                continue
            x = pdf[names].to_numpy(dtype=float)
            phi, base = ensemble_shap(x, trees, [1.0] * len(trees))
            n, m = x.shape
            yield pd.DataFrame({
                "order_id": np.repeat(pdf[key].to_numpy(), m),
                "feature": np.tile(np.array(names, dtype=object), n),
                "feature_value": x.reshape(-1),
                "attribution": phi.reshape(-1),
                "base_value": np.full(n * m, base)})

    return table.select(key, *names).mapInPandas(run, ATTRIBUTION_SCHEMA)
