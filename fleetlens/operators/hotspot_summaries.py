"""Hotspots of long periods from stored summaries of short ones.

The summary of an interval has at most `MOST_CELLS` cells: a mean position, the reports it stands for, and how
far they spread around it. With few positions every cell is one of them; with more, neighbours in a grid that
is as fine as possible are merged. Summaries of several intervals are merged in the same way, so hours come
from intervals and days from hours, and no position is read again. k-means on the cells is close to k-means on
all positions, because what a cell hides is small against the distance between hotspots.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.timecols import floor_to
from ..session import materialize
from .hotspot_groups import fit_group, in_blocks

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Cells of an interval's summary, and of an hour's or a day's.
MOST_CELLS, MOST_PERIOD_CELLS = 1000, 4000

#: Starts of k-means for every k; the closest fit counts.
DRAWS = 5

CELL = ["latitude", "longitude", "reports", "spread"]


def merge_cells(x: np.ndarray, reports: np.ndarray, spread: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """At most `most` cells that stand for the given ones: equal positions merge first, then those that share a
    square of the finest grid that is coarse enough."""
    cells, inside = np.unique(x, axis=0, return_inverse=True)
    if len(cells) > most:
        fine, coarse = -50, 1023  # side lengths as powers of two
        while fine < coarse:
            middle = (fine + coarse) // 2
            if len(np.unique(np.floor(np.ldexp(cells, -middle)), axis=0)) > most:
                fine = middle + 1
            else:
                coarse = middle
        inside = np.unique(np.floor(np.ldexp(cells, -fine)), axis=0, return_inverse=True)[1].ravel()[inside.ravel()]
    inside = inside.ravel()
    total = np.bincount(inside, reports)
    means = np.column_stack([np.bincount(inside, reports * x[:, i]) / total for i in (0, 1)])
    if len(cells) == len(total):
        means = cells  # unchanged, without rounding
    return means, total, np.bincount(inside, spread + reports * ((x - means[inside]) ** 2).sum(axis=1))


def _merged(rows: DataFrame, keys: Sequence[str], most: int) -> DataFrame:
    """One summary for each value of `keys` from all cells that have it."""
    def merge(cells: pd.DataFrame) -> pd.DataFrame:
        means, reports, spread = merge_cells(cells[CELL[:2]].to_numpy(), cells["reports"].to_numpy("float64"),
                                             cells["spread"].to_numpy(), most)
        out = pd.DataFrame({"latitude": means[:, 0], "longitude": means[:, 1], "reports": np.round(reports).astype("int64"), "spread": spread})
        return out.assign(**{k: cells[k].iloc[0] for k in keys})[[*keys, *CELL]]

    kinds = [f"`{k}` {rows.schema[k].dataType.simpleString()}" for k in keys]
    return rows.select(*keys, *CELL).groupBy(*keys).applyInPandas(merge, ", ".join(
        [*kinds, "latitude double, longitude double, reports long, spread double"]))


def summarize_intervals(points: DataFrame, interval: str, most: int = MOST_CELLS) -> DataFrame:
    """The summary of every value of `interval`: (interval, latitude, longitude, reports, spread) per cell.

    Large intervals are summarised in blocks first.
    """
    blocks = in_blocks(points, interval, None).withColumnRenamed("w", "reports").withColumn("spread", F.lit(0.0))
    return _merged(_merged(blocks, [interval, "_block"], most), [interval], most)


def hotspots_of_periods(summaries: DataFrame, interval: str, most: int = MOST_PERIOD_CELLS) -> DataFrame:
    """Best-silhouette hotspots of every UTC hour and day from interval summaries.

    Returns period (hour or day), period_start, k, silhouette, centre_rank, latitude, longitude and points, the
    reports that a centre stands for. Periods with fewer than two positions give no rows.
    """
    hours = materialize(_merged(summaries.withColumn("period_start", floor_to(interval, 3600)), ["period_start"], most))
    days = _merged(hours.withColumn("period_start", floor_to("period_start", 86_400)), ["period_start"], most)
    periods = hours.withColumn("period", F.lit("hour")).unionByName(days.withColumn("period", F.lit("day")))
    names = ["period", "period_start", "k", "silhouette", "centre_rank", "latitude", "longitude", "points"]

    def fit(key: tuple, cells: pd.DataFrame) -> pd.DataFrame:
        rows = fit_group(cells[CELL[:2]].to_numpy(), cells["reports"].to_numpy("float64"), spread=cells["spread"].to_numpy(), draws=DRAWS)
        return pd.DataFrame([(*key, *row) for row in rows], columns=names)

    return periods.groupBy("period", "period_start").applyInPandas(
        fit, "period string, period_start timestamp, k int, silhouette double, centre_rank int, latitude double, longitude double, points long")
