"""Reach planning: which publishers to book so that together they reach the most users.

The plan is greedy: each choice is the publisher that adds the most users to those reached so far.
What a publisher adds never grows while others are chosen, and is never more than its own users.
So only large publishers need comparing, as long as the best of them adds more than any other one
has.  Users who see the same large publishers are counted as one row, and a choice takes a pass
over these rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ctrlab.session import checkpointed

#: How many of the largest publishers are compared at first.
FIRST_COMPARED = 500


def _audiences(pairs: DataFrame, sizes: DataFrame, at_least: int, publisher: str, user: str) -> DataFrame:
    """(publishers, users): how many users see each set of publishers of the given size or more."""
    large = sizes.where(F.col("users") >= at_least).select(publisher)
    seen = pairs.join(large, publisher).groupBy(user).agg(F.sort_array(F.collect_set(publisher)).alias("publishers"))
    return checkpointed(seen.groupBy("publishers").agg(F.count(F.lit(1)).alias("users")))


def reach_plan(requests: DataFrame, steps: int = 20, publisher: str = "publisher", user: str = "user",
               first_compared: int = FIRST_COMPARED) -> DataFrame:
    """(step, publisher, users, new_users, total_users, reach) of up to ``steps`` choices.

    Ties go to the publisher that comes first by code points.  The plan ends early once no
    publisher adds a user.  Rows without a publisher or user do not count.
    """
    pairs = checkpointed(requests.where(F.col(publisher).isNotNull() & F.col(user).isNotNull())
                         .select(publisher, user).distinct())
    sizes = checkpointed(pairs.groupBy(publisher).agg(F.count(F.lit(1)).alias("users")))
    everyone = pairs.select(user).distinct().count()
    smallest = sizes.orderBy(F.desc("users")).limit(first_compared).agg(F.min("users")).first()[0]
    at_least = smallest or 1
    audiences = _audiences(pairs, sizes, at_least, publisher, user)

    chosen: list[tuple[str, int]] = []
    reached = 0
    while len(chosen) < steps and reached < everyone:
        names = F.array(*(F.lit(name) for name, _ in chosen)).cast("array<string>")
        best = (audiences.where(~F.arrays_overlap("publishers", names))
                .select(F.explode("publishers").alias("name"), "users")
                .groupBy("name").agg(F.sum("users").alias("added")).orderBy(F.desc("added"), "name").first())
        added = best["added"] if best else 0
        if added < at_least and at_least > 1:
            # A publisher left out so far may add as much.
            at_least = max(1, added // 2)
            audiences = _audiences(pairs, sizes, at_least, publisher, user)
            continue
        chosen.append((best["name"], added))
        reached += added

    own = {row[publisher]: row["users"] for row in sizes.where(F.col(publisher).isin([name for name, _ in chosen])).collect()}
    rows, total = [], 0
    for step, (name, added) in enumerate(chosen, 1):
        total += added
        rows.append((step, name, own[name], added, total, total / everyone))
    return requests.sparkSession.createDataFrame(
        rows, "step int, publisher string, users bigint, new_users bigint, total_users bigint, reach double")
