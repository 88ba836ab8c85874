"""Automated visitors whose agent text does not say so, found by how they browse.

People who look at many pages also put something into the cart, leave an email or
buy now and then.  A crawler only fetches pages.  For each visitor the chance that
a person would do so little beside viewing pages is bounded from above, given how
often all visitors do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.config import PAGE_VIEW
from clicktrail.functions.bots import is_crawler
from clicktrail.operators.staging import unified_client

FALSE_ALARMS = 0.1


def hidden_crawlers(raw: DataFrame, false_alarms: float = FALSE_ALARMS) -> DataFrame:
    """Visitors who do less beside viewing pages than people would.

    ``false_alarms`` is how many people may be expected in the result, whatever the
    number of visitors.  ``chance`` bounds the chance that a person acts like the
    visitor: exp(-n KL(a/n || q)) for a actions among n events where all visitors
    have a share of q.  People differ more than coins do, so the exponent is divided
    by the spread that their counts show.  Visitors who ever named themselves a
    crawler, and events without a visitor or a name, are left out.
    """
    events = raw.select(unified_client().alias("unified_client"), "event_name", "user_agent", "ts").where("unified_client is not null")
    visitors = events.groupBy("unified_client").agg(
        F.count("event_name").alias("events"),
        F.count_if(F.col("event_name") != PAGE_VIEW).alias("actions"),
        F.max("user_agent").alias("user_agent"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.bool_or(is_crawler("user_agent")).alias("_named"),
    )
    visitors = visitors.where("not _named and events > 0").drop("_named")
    # One row of sums.
    sums = visitors.agg(F.count(F.lit(1)), F.sum("events"), F.sum("actions"), F.sum(F.col("actions") * F.col("actions") / F.col("events"))).first()
    count, total, acted, squares = (float(s or 0) for s in sums)
    share = acted / total if total else 0.0
    spread = (squares - share * acted) / (share * (1 - share) * count) if 0 < share < 1 else 1.0
    own = F.col("actions") / F.col("events")
    part = lambda p, q: F.when(p > 0, p * F.log(p / F.lit(q))).otherwise(0.0)
    distance = part(own, share) + part(1 - own, 1 - share) if 0 < share < 1 else F.lit(0.0)
    chance = F.when(own < share, F.exp(-F.col("events") * distance / max(spread, 1.0))).otherwise(1.0)
    judged = visitors.withColumn("expected_actions", F.col("events") * F.lit(share)).withColumn("chance", chance)
    found = judged.where(F.col("chance") * F.lit(count) <= F.lit(false_alarms))
    return found.select("unified_client", "user_agent", "events", "actions", "expected_actions", "chance", "first_ts", "last_ts")
