"""Hidden crawlers among made-up visitors, and in the event table."""

import random

from conftest import data_dir
from pyspark.sql import functions as F

from clicktrail.operators.crawlers import hidden_crawlers
from clicktrail.sources.tables import read_table

COLUMNS = "client_id string, clientId string, event_name string, user_agent string, ts timestamp"


def test_only_those_who_never_act_are_found(spark):
    """Made-up visitors: people of different habits, two silent fetchers, one that names itself, and odd rows."""
    rng = random.Random(3)
    rows = [(None, None, "page_viewed", "x", None), ("blank", None, None, None, None)]
    for i in range(400):
        habit = rng.uniform(0.1, 0.4)
        rows += [(f"p{i}", None, "checkout_started" if rng.random() < habit else "page_viewed", "Browser", None) for _ in range(rng.randint(1, 80))]
    for name, agent in (("quiet", "Browser"), ("other", None), ("named", "Some Bot")):
        rows += [(None, name, "page_viewed", agent, None)] * 300
    got = {r.unified_client: (r.events, r.actions) for r in hidden_crawlers(spark.createDataFrame(rows, COLUMNS)).collect()}
    assert got == {"quiet": (300, 0), "other": (300, 0)}


def test_without_contrast_nobody_is_found(spark):
    for rows in ([], [("a", None, "page_viewed", None, None)] * 50, [("a", None, "checkout_started", None, None)] * 50):
        assert hidden_crawlers(spark.createDataFrame(rows, COLUMNS)).isEmpty()


def test_found_visitors_of_the_event_table_are_fetchers(spark):
    """One agent of the tables fetches pages without calling itself a crawler."""
    raw = read_table(spark, data_dir("sf0.1"), "web_events")
    fetcher = F.col("user_agent").contains("PageFetcher")
    found = hidden_crawlers(raw).agg(F.count(F.lit(1)), F.count_if(fetcher)).first()
    busy = raw.where(fetcher).groupBy(F.coalesce("client_id", "clientId").alias("v")).count().where("count >= 100 and v is not null").count()
    assert found[1] >= 0.95 * found[0] and found[1] >= 0.9 * busy > 0
