"""What happened before a request: earlier requests and clicks of the same publisher or user.

Keys are long-tailed, and one publisher can hold a tenth of all rows.  So no key is gathered into
one task: running totals are taken over a global order of (key, time).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ctrlab.operators.ranking import running_totals
from ctrlab.operators.reports import MAX_EPOCH_SECONDS, click
from ctrlab.schema import MISSING


def timed_clicks(requests: DataFrame, *keys: str) -> DataFrame:
    """(request_id, timestamp, click, keys) of the requests with a usable event time; click is 0 or 1."""
    return requests.where(F.col("timestamp") <= MAX_EPOCH_SECONDS).select(
        "request_id", "timestamp", click(requests).cast("long").alias("click"), *keys)


def past_counts(events: DataFrame, key: str, time: str = "timestamp", event: str = "click") -> DataFrame:
    """(key, time, n_before, events_before) for every pair of key and time.

    Only strictly earlier rows of the key count, so rows with equal times never count for each
    other.  Rows without a key have no history and no row here.
    """
    moments = (events.where(F.col(key).isNotNull()).groupBy(key, time)
               .agg(F.count(F.lit(1)).alias("_n"), F.sum(event).alias("_events")))
    totals = running_totals(moments, [F.col(time)], {"n_before": "_n", "events_before": "_events"}, [key])
    return totals.select(key, time, (F.col("n_before") - F.col("_n")).alias("n_before"),
                         (F.col("events_before") - F.col("_events")).alias("events_before"))


def past_click_features(requests: DataFrame, keys: tuple[str, ...] = ("publisher", "user")) -> DataFrame:
    """Requests and clicks of each key before every request: (request_id, <key>_requests, <key>_clicks, ...).

    Missing keys have missing counts.  A request's own label and later requests never matter.
    """
    events = timed_clicks(requests, *keys)
    out = events
    for key in keys:
        # Joined by key and moment: a large key is spread over its moments.
        past = past_counts(events, key).withColumnsRenamed(
            {"n_before": f"{key}_requests", "events_before": f"{key}_clicks"})
        out = out.join(past, [key, "timestamp"], "left")
    return out.select("request_id", *(f"{key}_{what}" for key in keys for what in ("requests", "clicks")))


def click_rate_by_exposure(requests: DataFrame, key: str = "user") -> DataFrame:
    """(exposure, requests, clicks, click_rate): all keys' first requests, second requests and so on."""
    events = timed_clicks(requests, key).where(F.col(key).isNotNull()).withColumn("_one", F.lit(1))
    numbered = running_totals(events, [F.col("timestamp"), F.col("request_id")], {"exposure": "_one"}, [key])
    return (numbered.groupBy("exposure").agg(F.count(F.lit(1)).alias("requests"), F.sum("click").alias("clicks"))
            .withColumn("click_rate", F.col("clicks") / F.col("requests")))


def fill_from_history(requests: DataFrame, columns: tuple[str, ...] = ("city", "network", "os"), key: str = "user") -> DataFrame:
    """(request_id, columns, filled): missing values taken from the key's latest earlier request with one.

    NULL and the missing-value marker count as missing, the empty string does not.  Requests at the
    same time never fill each other; of several at the latest time, the largest request id counts.
    A value stays NULL without such a request, key or usable time.

    All requests of a key at one second share their history, so they are merged first.  Values are
    then carried forward within each hour and from hour to hour: no task holds more than the
    seconds of an hour or the hours of the log for a key, however many requests it has.
    """
    present = {name: F.when(F.col(name) != MISSING, F.col(name)) for name in columns}
    rows = requests.select("request_id", "timestamp", key, *(value.alias(name) for name, value in present.items()))
    moments = (rows.where(F.col(key).isNotNull() & (F.col("timestamp") <= MAX_EPOCH_SECONDS))
               .groupBy(key, F.floor(F.col("timestamp") / 3600).alias("_hour"), "timestamp")
               .agg(*(F.max_by(name, F.when(F.col(name).isNotNull(), F.col("request_id"))).alias(name) for name in columns)))

    def carried(within: list[str], order: str) -> list:
        earlier = Window.partitionBy(*within).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return [F.last(name, ignorenulls=True).over(earlier).alias(f"_{order}_{name}") for name in columns]

    hours = moments.groupBy(key, "_hour").agg(
        *(F.max_by(name, F.when(F.col(name).isNotNull(), F.col("timestamp"))).alias(name) for name in columns))
    past = (moments.select(key, "_hour", "timestamp", *carried([key, "_hour"], "timestamp"))
            .join(hours.select(key, "_hour", *carried([key], "_hour")), [key, "_hour"])
            .select(key, "timestamp", *(F.coalesce(f"_timestamp_{name}", f"__hour_{name}").alias(f"_past_{name}") for name in columns)))
    taken = [(F.col(name).isNull() & F.col(f"_past_{name}").isNotNull()).cast("int") for name in columns]
    return rows.join(past, [key, "timestamp"], "left").select(
        "request_id", *(F.coalesce(name, f"_past_{name}").alias(name) for name in columns), sum(taken, F.lit(0)).alias("filled"))
