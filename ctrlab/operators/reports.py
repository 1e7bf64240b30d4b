"""Group-by reports over the request log: click rates, audits of the cleaning rules,
activity per key, approximate reach and bid-floor statistics.

All reports are hash aggregations.  Counts, sums, minima and maxima are combined map-side,
so a key that holds a large share of the rows (a dominant publisher, a heavy user, the
'no-value' group) is reduced within each task before the shuffle.  Distinct counts are
planned by Spark as two aggregation steps over (key, value) and then key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ctrlab.functions import cleaners as C
from ctrlab.functions.lookup import collect_bounded, literal_map, lookup


#: Epoch-second values above this are millisecond mistakes and have no usable event time.
MAX_EPOCH_SECONDS = 100_000_000_000


def click(df: DataFrame, column: str = "label") -> Column:
    """The encoded click (1.0 / 0.0) of a raw label column."""
    return C.encode_label(F.col(column), df.schema[column].dataType)


def _rate_aggs(clicks: Column) -> list[Column]:
    return [F.count(F.lit(1)).alias("requests"), F.sum(clicks).cast("bigint").alias("clicks")]


def _with_rate(df: DataFrame) -> DataFrame:
    return df.withColumn("click_rate", F.col("clicks") / F.col("requests"))


def event_seconds(col: Column) -> Column:
    """Epoch seconds usable as event time: NULL for NULL or millisecond-scale values."""
    return F.when(col <= F.lit(MAX_EPOCH_SECONDS), col)


def utc_date_of(seconds: Column) -> Column:
    """UTC calendar date of epoch seconds (independent of the session time zone)."""
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))


def utc_hour_of(seconds: Column) -> Column:
    """UTC hour of day (0-23) of epoch seconds."""
    return F.floor(F.pmod(seconds, F.lit(86400)) / F.lit(3600)).cast("int")


def interest_tokens(text: Column) -> Column:
    """Non-empty trimmed tokens of a comma-separated list."""
    return F.filter(F.transform(F.split(text, ",", -1), C.strip_whitespace), lambda t: t != F.lit(""))


# ------------------------------------------------------------------ click rates

def click_rate_by_interest(df: DataFrame, dicts, labels: list[str]) -> DataFrame:
    """Requests, clicks and rate per decoded interest, a row counted once per distinct interest."""
    decoded = C.decode_interest_list(F.col("interests"), dicts.interest_map)
    tokens = F.array_distinct(F.filter(F.split(decoded, ",", -1), lambda t: t != F.lit("")))
    exploded = df.select(F.explode(tokens).alias("interest"), click(df).alias("click"))
    known = F.col("interest").isin(*labels) if labels else F.lit(False)
    return _with_rate(exploded.groupBy("interest").agg(*_rate_aggs(F.col("click")))).select(
        "interest", "requests", "clicks", "click_rate", known.alias("known"))


def click_rate_by_carrier(df: DataFrame, dicts) -> DataFrame:
    """Requests, clicks, rate and distinct raw codes per decoded carrier name."""
    carrier = C.decode_network(F.col("network"), dicts.carrier_map)
    out = df.groupBy(carrier.alias("carrier")).agg(
        *_rate_aggs(click(df)), F.count_distinct("network").alias("codes"))
    return _with_rate(out).select("carrier", "requests", "clicks", "click_rate", "codes")


def click_rate_by_hour(df: DataFrame) -> DataFrame:
    """Requests and click rate per UTC event date and hour."""
    seconds = F.col("timestamp")
    # A plain range predicate, so the scan can skip row groups.
    usable = seconds.isNotNull() & (seconds <= F.lit(MAX_EPOCH_SECONDS))
    out = (df.filter(usable)
           .groupBy(utc_date_of(seconds).alias("event_date"), utc_hour_of(seconds).alias("event_hour"))
           .agg(*_rate_aggs(click(df))))
    return _with_rate(out).select("event_date", "event_hour", "requests", "clicks", "click_rate")


def click_rate_by_os_size(df: DataFrame, bidfloor_mean: float) -> DataFrame:
    """Requests, clicks, rate and mean imputed bid floor per normalised OS and ad size."""
    out = df.groupBy(C.normalize_os(F.col("os")).alias("os"), C.format_size(F.col("size")).alias("size")).agg(
        *_rate_aggs(click(df)), F.avg(C.impute_double(F.col("bidfloor"), bidfloor_mean)).alias("avg_bidfloor"))
    return _with_rate(out).select("os", "size", "requests", "clicks", "click_rate", "avg_bidfloor")


def click_rate_by_publisher(df: DataFrame) -> DataFrame:
    """Requests, clicks, rate and distinct users per publisher (NULL is its own group)."""
    out = df.groupBy("publisher").agg(*_rate_aggs(click(df)), F.count_distinct("user").alias("users"))
    return _with_rate(out).select("publisher", "requests", "clicks", "click_rate", "users")


def click_rate_by_exchange(df: DataFrame) -> DataFrame:
    """Requests, clicks, rate and bid-floor range per exchange and placement kind."""
    present = C.present_double(F.col("bidfloor"))
    out = df.groupBy(C.fill_missing(F.col("exchange")).alias("exchange"),
                     C.fill_missing(F.col("appOrSite")).alias("appOrSite")).agg(
        *_rate_aggs(click(df)), F.min(present).alias("min_bidfloor"),
        F.max(present).alias("max_bidfloor"), F.avg(present).alias("avg_bidfloor"))
    return _with_rate(out).select("exchange", "appOrSite", "requests", "clicks", "click_rate",
                                  "min_bidfloor", "max_bidfloor", "avg_bidfloor")


def label_balance(df: DataFrame) -> DataFrame:
    """Rows per raw label text, with the encoded class of each text."""
    return (df.groupBy(F.col("label").alias("label_text")).agg(F.count(F.lit(1)).alias("requests"))
            .select("label_text", C.encode_label(F.col("label_text")).alias("encoded"), "requests"))


def top_publishers(df: DataFrame, total_rows: int, n: int = 20) -> DataFrame:
    """The ``n`` publishers with most requests (ties by name), with clicks and share of all rows.

    The top-k is a ``TakeOrderedAndProject``: each task keeps its own best ``n`` groups.
    """
    grouped = (df.filter(F.col("publisher").isNotNull())
               .groupBy("publisher").agg(*_rate_aggs(click(df))))
    top = grouped.orderBy(F.col("requests").desc(), F.col("publisher").asc()).limit(n)
    order = F.row_number().over(_top_window())
    return top.select(order.alias("rank"), "publisher", "requests", "clicks",
                      (F.col("requests") / F.lit(total_rows) if total_rows else F.lit(None).cast("double"))
                      .alias("share"))


def _top_window():
    from pyspark.sql import Window
    # Runs over at most ``n`` rows left by the limit.
    return Window.orderBy(F.col("requests").desc(), F.col("publisher").asc())


def user_click_activity(df: DataFrame) -> DataFrame:
    """Requests, clicks, distinct publishers and event-time span per user."""
    seconds = F.when(F.col("timestamp") < F.lit(MAX_EPOCH_SECONDS), F.col("timestamp"))
    return (df.filter(F.col("user").isNotNull()).groupBy("user")
            .agg(*_rate_aggs(click(df)), F.count_distinct("publisher").alias("publishers"),
                 F.min(seconds).alias("first_seen"), F.max(seconds).alias("last_seen")))


# ------------------------------------------------------------------ audits of the cleaning rules

def os_value_mapping(df: DataFrame) -> DataFrame:
    """Each raw OS text with its normalised family and row count."""
    return (df.groupBy(F.col("os").alias("raw_os")).agg(F.count(F.lit(1)).alias("requests"))
            .select("raw_os", C.normalize_os(F.col("raw_os")).alias("os"), "requests"))


def unknown_interest_codes(df: DataFrame, codes: list[str]) -> DataFrame:
    """Interest tokens that no dictionary code decodes: occurrences and rows carrying them."""
    known = literal_map([(code, code) for code in codes])
    unknown = F.filter(interest_tokens(F.col("interests")), lambda t: lookup(known, t).isNull())
    per_row = (df.filter(F.col("interests").isNotNull()).select(unknown.alias("u"))
               .select("u", F.explode(F.array_distinct("u")).alias("token")))
    occurrences = F.size(F.filter(F.col("u"), lambda x: x == F.col("token")))
    return per_row.groupBy("token").agg(F.sum(occurrences).cast("bigint").alias("occurrences"),
                                        F.count(F.lit(1)).alias("requests"))


def unknown_network_codes(df: DataFrame, codes: list[str]) -> DataFrame:
    """Raw carrier codes that the dictionary does not know (after the alias), with row counts."""
    resolved = C.resolve_carrier_alias(F.col("network"))
    unknown = lookup(literal_map([(code, code) for code in codes]), resolved).isNull()
    return (df.filter(F.col("network").isNotNull() & unknown)
            .groupBy("network").agg(F.count(F.lit(1)).alias("requests")))


# ------------------------------------------------------------------ arrival and reach

def late_arrival_report(df: DataFrame, late_seconds: int = 3600) -> DataFrame:
    """Per UTC event date: rows, rows received more than ``late_seconds`` after the event,
    and the largest lag in whole seconds.  Rows without a usable event time form the NULL date."""
    seconds = event_seconds(F.col("timestamp"))
    lag_micros = F.unix_micros(F.col("received_at")) - seconds * F.lit(1_000_000)
    return (df.groupBy(utc_date_of(seconds).alias("event_date"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count_if(lag_micros > F.lit(late_seconds * 1_000_000)).alias("late"),
                 F.floor(F.max(lag_micros) / F.lit(1_000_000)).cast("bigint").alias("max_lag_seconds")))


def approx_distinct_users_by_publisher(df: DataFrame, log2_buckets: int = 14) -> DataFrame:
    """Rows and estimated distinct users per publisher (never above the rows).

    A HyperLogLog sketch of bounded size per publisher is merged map-side, so a dominant
    publisher costs no distinct shuffle of its users.  The sketch counts small groups almost
    exactly, so one method serves publishers of every size.
    """
    users = F.hll_sketch_estimate(F.hll_sketch_agg("user", F.lit(log2_buckets)))
    counted = df.filter(F.col("publisher").isNotNull()).groupBy("publisher").agg(
        F.count(F.lit(1)).alias("requests"), users.alias("_users"))
    return counted.select("publisher", "requests", F.least("_users", "requests").alias("approx_users"))


def approx_bidfloor_quantiles(df: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Row count and approximate quartiles and 99th percentile of present bid floors per exchange."""
    present = df.filter(F.col("bidfloor").isNotNull() & ~F.isnan("bidfloor"))
    q = F.percentile_approx("bidfloor", [0.25, 0.5, 0.75, 0.99], accuracy)
    return (present.groupBy("exchange").agg(F.count(F.lit(1)).alias("values"), q.alias("_q"))
            .select("exchange", "values", *[F.col("_q")[i].alias(n) for i, n in
                                           enumerate(["p25", "p50", "p75", "p99"])]))


def approx_top_interests(df: DataFrame, n: int = 50, min_share: float = 0.01) -> DataFrame:
    """The most frequent raw interest tokens with their counts.

    Token counts are combined map-side (the number of distinct tokens is small compared with
    the rows).  Tokens below ``min_share`` of all occurrences are not reported; at most ``n``
    tokens are returned, most frequent first.
    """
    counts = (df.select(F.explode(interest_tokens(F.col("interests"))).alias("token"))
              .groupBy("token").agg(F.count(F.lit(1)).alias("approx_count")))
    total = counts.agg(F.sum("approx_count")).first()[0] or 0
    return (counts.filter(F.col("approx_count") >= F.lit(min_share * total))
            .orderBy(F.col("approx_count").desc(), F.col("token").asc()).limit(n))


def bidfloor_by_publisher(df: DataFrame, bidfloor_mean: float) -> DataFrame:
    """Per publisher: rows, imputed rows and statistics of the imputed bid floor."""
    floor = C.impute_double(F.col("bidfloor"), bidfloor_mean)
    return df.groupBy("publisher").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("bidfloor").isNull() | F.isnan("bidfloor")).alias("imputed"),
        F.avg(floor).alias("avg_bidfloor"), F.min(floor).alias("min_bidfloor"),
        F.max(floor).alias("max_bidfloor"), F.stddev_samp(floor).alias("stddev_bidfloor"))


def dictionary_values(df: DataFrame, column: str) -> list[str]:
    """Values of one column of a small dictionary table (size-checked)."""
    return [r[0] for r in collect_bounded(df.select(column))]


