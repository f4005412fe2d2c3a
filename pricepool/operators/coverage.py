"""Coverage checks over day windows: backfill gaps, point totals, FX gap days.

The day grid is generated from parameters (a start, an end and the series or
currencies present) with ``sequence``/``explode`` inside the tasks, and the
observations are matched to it with equi-joins on (key, day).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricepool.session import use_utc

DAY_MS = 86_400_000


def _utc_ms(day: dt.date) -> int:
    return int(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc).timestamp() * 1000)


def window_points(responses: DataFrame, points: DataFrame) -> DataFrame:
    """Per (series, window_start_ms) with at least one response: responses
    (all statuses) and points (pairs landed from good responses)."""
    per_window = responses.groupBy("series", "window_start_ms").agg(F.count(F.lit(1)).alias("responses"))
    landed = points.groupBy("series", "window_start_ms").agg(F.count(F.lit(1)).alias("points"))
    return per_window.join(landed, ["series", "window_start_ms"], "left").select(
        "series", "window_start_ms", "responses", F.coalesce("points", F.lit(0)).cast("long").alias("points")
    )


def point_totals(responses: DataFrame, points: DataFrame) -> DataFrame:
    """Points per series and window with a running total in window order.

    The running sum is a window over one row per (series, day window), so a
    series' task holds one row per day of its span, never its points.
    """
    w = Window.partitionBy("series").orderBy("window_start_ms").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return window_points(responses, points).select(
        "series", "window_start_ms", "points", F.sum("points").over(w).cast("long").alias("running_points")
    )


def gap_windows(
    responses: DataFrame,
    points: DataFrame,
    series: Sequence[str] = ("dominance", "market_cap"),
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> DataFrame:
    """Day windows in [start, end) of each series that landed no point.

    Without ``start`` or ``end`` the days run from the first window that any
    response asks for, or to the last; no responses then mean no days.
    Columns: series, window_start (timestamp), responses (all statuses, 0 if
    the window was never fetched).
    """
    first, last = F.min("window_start_ms"), F.max("window_end_ms")
    first = first - F.pmod(first, F.lit(DAY_MS)) if start is None else F.lit(_utc_ms(start))
    last = last + F.pmod(-last, F.lit(DAY_MS)) if end is None else F.lit(_utc_ms(end))
    days = F.when(F.col("last") > F.col("first"), F.sequence("first", F.col("last") - DAY_MS, F.lit(DAY_MS)))
    grid = (
        responses.agg(first.alias("first"), last.alias("last"))
        .select(F.explode(days).alias("window_start_ms"))
        .select(F.explode(F.array(*map(F.lit, series))).alias("series"), "window_start_ms")
    )
    seen = window_points(responses, points)
    covered = seen.where(F.col("points") > 0).select("series", "window_start_ms")
    return (
        grid.join(covered, ["series", "window_start_ms"], "left_anti")
        .join(seen.select("series", "window_start_ms", "responses"), ["series", "window_start_ms"], "left")
        .select(
            "series",
            F.timestamp_millis("window_start_ms").alias("window_start"),
            F.coalesce("responses", F.lit(0)).cast("long").alias("responses"),
        )
    )


def fx_gap_days(
    history: DataFrame,
    points: DataFrame,
    start: dt.date = dt.date(2018, 1, 1),
    last: dt.date = dt.date(2018, 1, 28),
) -> DataFrame:
    """UTC days in [start, last] on which a currency has no daily FX point.

    ``points``: doc_id, currency, epoch_s of the valid daily points.
    documents: how many documents of the currency span the day (first point's
    day to last point's day).  Columns: currency, day, documents.
    """
    use_utc(history.sparkSession)
    day = F.to_date(F.timestamp_seconds("epoch_s"))
    grid = history.select("currency").distinct().select(
        "currency", F.explode(F.sequence(F.lit(start), F.lit(last))).alias("day")
    )
    have = points.select("currency", day.alias("day")).distinct()
    spans = (
        points.groupBy("doc_id", "currency").agg(F.min(day).alias("d0"), F.max(day).alias("d1"))
        .select("currency", F.explode(F.sequence("d0", "d1")).alias("day"))
        .groupBy("currency", "day").agg(F.count(F.lit(1)).alias("documents"))
    )
    return (
        grid.join(have, ["currency", "day"], "left_anti")
        .join(spans, ["currency", "day"], "left")
        .select("currency", "day", F.coalesce("documents", F.lit(0)).cast("long").alias("documents"))
    )
