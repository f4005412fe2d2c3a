"""Stored JSON documents: daily FX history and indicator backfill responses.

Both arrive as JSON text in a table column.  They are parsed with explicit
schemas by ``from_json`` inside the scan tasks; an invalid document is kept
aside with its id instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepool.functions.parse import epoch_ms_to_s, json_array_member, json_object

# FX history: {"HistoricalPoints": [{"PointInTime": ms, "InterbankRate": r}]}.
# Elements are parsed one by one, so an odd one loses only itself.
FX_HISTORY_SCHEMA = "struct<HistoricalPoints array<string>>"
FX_POINT_SCHEMA = "struct<PointInTime string, InterbankRate string>"


def fx_daily_points(history: DataFrame) -> DataFrame:
    """One row per daily point of every valid FX history document.

    Input: doc_id, currency, body.  Output: doc_id, currency, epoch_s, ratio.
    Elements lacking either field are dropped; overlapping or repeated
    documents are not merged.
    """
    parsed = history.where(json_object("body")).select(
        "doc_id", "currency", F.from_json("body", FX_HISTORY_SCHEMA).alias("j")
    )
    elements = parsed.select("doc_id", "currency", F.explode("j.HistoricalPoints").alias("p"))
    pts = elements.select("doc_id", "currency", F.from_json("p", FX_POINT_SCHEMA).alias("p"))
    ms = F.col("p.PointInTime").try_cast("long")
    rate = F.col("p.InterbankRate").try_cast("double")
    return pts.where(ms.isNotNull() & rate.isNotNull()).select(
        "doc_id", "currency", epoch_ms_to_s(ms).alias("epoch_s"), rate.alias("ratio")
    )


def invalid_fx_documents(history: DataFrame) -> DataFrame:
    """FX history documents whose body is not a JSON object: doc_id, currency."""
    return history.where(~json_object("body")).select("doc_id", "currency")


def payload_points(responses: DataFrame, unit_per_second: int = 1000) -> DataFrame:
    """Flatten stored indicator responses to points.

    A response contributes when its status is 200 and its body is a JSON
    object whose member named by ``data_key`` is an array; each element
    ``[time, value]`` with both present gives one row.  Time is converted from
    ``1 / unit_per_second`` seconds to whole epoch seconds.  Nothing is
    deduplicated.  Output: response_id, series, window_start_ms, epoch_s, value.
    """
    ok = responses.where((F.col("status") == 200) & json_object("body"))
    elements = F.explode(json_array_member("body", "data_key"))
    pairs = ok.select("response_id", "series", "window_start_ms", elements.alias("e")).withColumn(
        "e", F.from_json("e", "array<string>")
    )
    t = F.get(F.col("e"), 0).try_cast("long")
    v = F.get(F.col("e"), 1).try_cast("double")
    return pairs.where(t.isNotNull() & v.isNotNull()).select(
        "response_id", "series", "window_start_ms",
        epoch_ms_to_s(t, unit_per_second).alias("epoch_s"), v.alias("value"),
    )
