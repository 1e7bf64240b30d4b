"""Labels for requests from a log of clicks that can arrive late, twice or without a request."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ctrlab.schema import REQUEST_FIELDS


def clicks_by_request(click_log: DataFrame) -> DataFrame:
    """(request_id, clicks, first_clicked_at): different clicks on each request.

    Repeated deliveries of a click are merged first, so a request with very many of them is reduced
    within each task.
    """
    clicks = (click_log.where(F.col("request_id").isNotNull()).groupBy("request_id", "click_id")
              .agg(F.min("clicked_at").alias("clicked_at")))
    return clicks.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("clicks"), F.min("clicked_at").alias("first_clicked_at"))


def label_requests(requests: DataFrame, click_log: DataFrame) -> DataFrame:
    """One labelled row per request id, with ``clicks`` and ``first_clicked_at``.

    ``requests`` has the parsed fields with file_name and line_no; the first line of a repeated id
    stands for it.  The label is 'true' if the log holds any click on the request, else 'false';
    a label that the line itself carries is ignored.
    """
    fields = [name for name in REQUEST_FIELDS if name != "label"]
    first = (requests.where(F.col("request_id").isNotNull()).groupBy("request_id")
             .agg(F.min_by(F.struct(*fields), F.struct("file_name", "line_no")).alias("_first")))
    labelled = first.join(clicks_by_request(click_log), "request_id", "left")
    label = F.when(F.col("clicks").isNull(), "false").otherwise("true").alias("label")
    return labelled.select(
        "request_id", *(label if name == "label" else F.col(f"_first.{name}") for name in REQUEST_FIELDS),
        F.coalesce("clicks", F.lit(0)).alias("clicks"), "first_clicked_at")
