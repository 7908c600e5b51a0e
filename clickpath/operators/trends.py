"""Levels of daily revenue, and the days on which they change."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath.functions.lineage import cut_lineage

SHORTEST = 7
PENALTY = 3.0


def periods(values: np.ndarray, shortest: int = SHORTEST, penalty: float = PENALTY) -> list[int]:
    """First positions of the periods that cut a series at the least cost.

    A cut costs the squared distances to each period's mean, and for every period
    ``penalty`` times the variance from day to day times the logarithm of the length.
    Of equal costs the fewest periods win, then the earliest starts.
    """
    n = len(values)
    price = penalty * np.square(np.diff(values)).mean() / 2 * np.log(n) if n > 1 else 0.0
    centred = values - values.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (centred, centred**2))
    cost, count = np.full(n + 1, np.inf), np.zeros(n + 1, int)

    def cut(equal: float) -> list[int]:
        """The best cut of every rest of the series, from its end on; costs within ``equal`` are the same."""
        cost[n] = 0
        following = np.full(n + 1, n)
        for i in range(n - min(shortest, n), -1, -1):
            ends = np.arange(min(i + shortest, n), n + 1)
            total = squares[ends] - squares[i] - (sums[ends] - sums[i]) ** 2 / (ends - i) + price + cost[ends]
            near = np.flatnonzero(total <= total.min() + equal)
            best = near[np.argmin(count[ends[near]])]
            cost[i], count[i], following[i] = total[best], count[ends[best]] + 1, ends[best]
        starts = [0]
        while following[starts[-1]] < n:
            starts.append(int(following[starts[-1]]))
        return starts

    cut(0.0)
    return cut(1e-9 * cost[0] + 1e-12 * squares[n])


def revenue_change_points(daily: DataFrame, shortest: int = SHORTEST, penalty: float = PENALTY) -> DataFrame:
    """Periods of each campaign's daily revenue, with the mean of each.

    ``daily`` has one ``day, campaignId, revenue`` for each day with revenue; the
    series of all campaigns run from its first to its last day, and a missing
    day counts 0.  A campaign's group has one row for each day at most.
    """
    daily = cut_lineage(daily)
    first, last = daily.agg(F.min("day"), F.max("day")).first()

    def levels(rows: pd.DataFrame) -> pd.DataFrame:
        days = pd.date_range(first, last)
        series = pd.Series(rows["revenue"].to_numpy(), pd.DatetimeIndex(rows["day"])).reindex(days).fillna(0.0).to_numpy()
        starts = periods(series, shortest, penalty)
        ends = [*starts[1:], len(series)]
        return pd.DataFrame({
            "campaignId": rows["campaignId"].iloc[0],
            "first_day": days[starts].date,
            "last_day": days[np.array(ends) - 1].date,
            "mean_revenue": [series[a:b].mean() for a, b in zip(starts, ends, strict=True)],
        })

    return daily.groupBy("campaignId").applyInPandas(levels, "campaignId string, first_day date, last_day date, mean_revenue double")
