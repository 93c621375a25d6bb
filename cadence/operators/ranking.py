"""Top-n per group, rows at a group's maximum, and global top-k.

Per-group ranking filters ``row_number()`` against a literal, which lets Spark plan a
``WindowGroupLimit``: each task keeps only n rows per group before the shuffle, so a
hot group costs n rows of shuffle, not all of its rows. Callers aggregate first, so a
window partition holds one row per (group, label), never one per play.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_col: str | None = None,
) -> DataFrame:
    """Keep the first ``n`` rows of each group in ``order_by`` order (a total order is the
    caller's job: add a tiebreak column). ``rank_col`` keeps the 1-based position."""
    w = Window.partitionBy(*group_cols).orderBy(*order_by)
    name = rank_col or "_rank"
    out = df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= F.lit(n))
    return out if rank_col else out.drop(name)


def rows_at_group_max(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Keep every row whose ``value_col`` equals its group's maximum (ties all kept)."""
    w = Window.partitionBy(*group_cols)
    return df.withColumn("_gmax", F.max(value_col).over(w)).where(F.col(value_col) == F.col("_gmax")).drop("_gmax")


def top_k(df: DataFrame, order_by: Sequence[Column], k: int) -> DataFrame:
    """Global top-k. Sort directly followed by limit plans as ``TakeOrderedAndProject``:
    each task keeps k rows and one task merges them, with no full sort."""
    return df.orderBy(*order_by).limit(k)


def likely_best(scores: np.ndarray, k: int, slack: float | np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of all scores that may be among their row's ``k`` highest, if each is off by
    less than half of ``slack``. Few others are named, and no row is sorted."""
    columns = scores.shape[1]
    if columns <= k:
        return np.nonzero(np.isfinite(scores))
    # The k highest of the groups' maxima are k scores of the row, so its k highest aren't lower.
    width = max(columns // (16 * k), 1)
    whole = columns - columns % width
    tops = scores[:, :whole].reshape(len(scores), -1, width).max(axis=2)
    least = np.partition(tops, -k, axis=1)[:, -k] - slack
    row, column = np.nonzero(scores >= least[:, None].astype(scores.dtype))
    finite = np.isfinite(scores[row, column])
    return row[finite], column[finite]
