"""Purchase prediction: rows against plain loops, scores on visitors not learned from."""

import random
from collections import defaultdict

from conftest import data_dir
from pyspark.sql import functions as F

from clicktrail.operators import propensity, sessions
from clicktrail.operators.slices import TimeSlicer
from clicktrail.plans import analytics


def test_sessions_are_found_once(spark):
    plan = analytics.purchase_training_set(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "session-events" in plan and "web_events" not in plan


def test_moments_equal_a_plain_count(spark):
    staged = analytics.staged(spark, data_dir("sf0.001"))
    talks, want, bought_before = defaultdict(list), {}, defaultdict(int)
    for r in sessions.assign_sessions(staged, keep=("channel", "device")).collect():
        talks[r.unified_client, r.session_id].append(r)
    for (visitor, number), events in sorted(talks.items()):
        bought = min((r.ts for r in events if r.event_name == "checkout_completed"), default=None)
        first = min(events, key=lambda r: (r.ts, (r.pkey or "").encode(), r.channel.encode(), r.device))
        for cut in {r.ts for r in events}:
            if bought is None or cut < bought:
                names = [r.event_name for r in events if r.ts <= cut]
                counts = [names.count(n) for n in ("page_viewed", "product_added_to_cart", "checkout_started", "email_filled_on_popup")]
                want[visitor, number, cut] = (len(names), *counts, (cut - first.ts).total_seconds(), first.channel, first.device, number - 1, bought_before[visitor], bought is not None)
        bought_before[visitor] += sum(r.event_name == "checkout_completed" for r in events)
    for slicer in (TimeSlicer(), TimeSlicer(max_rows=1, sample_fraction=1.0)):
        got = propensity.purchase_moments(staged, slicer=slicer).collect()
        assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == want and len(got) == len(want)


def ranking(rows):
    """Chance that a session with a purchase scores above one without."""
    won, lost = ([r.score for r in rows if r.purchased is kind] for kind in (True, False))
    return sum((w > x) + (w == x) / 2 for w in won for x in lost) / (len(won) * len(lost))


def test_scores_come_close_to_known_chances(spark):
    """Made-up sessions whose chance of a purchase is known: no ranking beats that by chance."""
    rng, rows = random.Random(8), []
    for i in range(6000):
        carted, email, channel = rng.random() < 0.3, rng.random() < 0.2, rng.choice(["mail", "ads", "direct"])
        chance = 0.04 + 0.3 * carted + 0.1 * email + 0.2 * (channel == "mail")
        rows.append((f"v{i}", 1, 3 + carted + email, 3, int(carted), 0, int(email), 60.0, channel, "mobile", 0, 0, rng.random() < chance, chance))
    names = "unified_client string, session_id int, events int, page_views int, add_to_carts int, checkouts_started int, emails_left int, seconds double"
    moments = spark.createDataFrame(rows, f"{names}, channel string, device string, earlier_sessions int, earlier_purchases int, purchased boolean, chance double")
    held_out = F.crc32("unified_client") % 3 == 0
    scored = propensity.score(moments.where(held_out), propensity.fit(moments.where(~held_out)))
    best = scored.drop("score").withColumnRenamed("chance", "score").collect()
    assert ranking(scored.collect()) > ranking(best) - 0.02
    assert scored.agg(F.avg(F.abs(F.col("score") - F.col("chance")))).first()[0] < 0.05


def test_scores_fit_visitors_not_learned_from(spark):
    """These tables say little about who buys, so scores need only beat chance and fit its level."""
    moments = analytics.purchase_training_set(spark, data_dir("sf0.1")).withColumn("held_out", F.crc32("unified_client") % 3 == 0).checkpoint()
    scored = propensity.score(moments.where("held_out"), propensity.fit(moments.where("not held_out")))
    # One moment for each session, the same in every run.
    one = scored.groupBy("unified_client", "session_id").agg(F.min_by(F.struct("score", "purchased"), F.xxhash64("cut_ts")).alias("r")).select("r.*").collect()
    assert ranking(one) > 0.55
    assert 0.8 < sum(r.score for r in one) / sum(r.purchased for r in one) < 1.25
