"""The depth of the price tree, chosen by cross-validation."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from pricepool.models.evaluate import summary_frame
from pricepool.models.features import hash_bucket
from pricepool.models.regressors import fit_tree
from pricepool.models.tree_growth import held_out_errors


def tune_depth(
    rows: DataFrame, path: str, depths: Sequence[int] = (0, 5, 10, 20, 30), folds: int = 5, seed: int = 42,
) -> DataFrame:
    """depth, n, rmse and chosen: how well trees of each depth predict rows that
    they were not fitted on.  The tree of the chosen depth, fitted on all rows,
    is stored in the new folder ``path``.

    A row's fold follows from its time_label, so rows of one minute share it.
    Errors are pooled over all rows; of equally good depths the smallest is
    chosen.  The trees of all folds and depths are grown together.  The rows
    must lie in at least two folds."""
    rows = rows.withColumn("fold", hash_bucket("time_label", seed, folds)).persist()
    parts = sorted(r[0] for r in rows.select("fold").distinct().collect())
    if len(parts) < 2:
        raise ValueError("cross-validation needs rows in at least two folds")

    errors = held_out_errors(rows, depths, parts)
    found = [(depth, n, math.sqrt(squares / n)) for depth, (n, squares) in errors.items()]
    best = min(found, key=lambda f: (f[2], f[0]))[0]
    fit_tree(rows, max_depth=best).save(path)
    rows.unpersist()
    return summary_frame(rows.sparkSession, [(*f, f[0] == best) for f in found], "depth int, n long, rmse double, chosen boolean")
