"""How likely a session is to end in a purchase, judged from what has happened so far."""

from __future__ import annotations

from datetime import timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.config import ADD_TO_CART, CHECKOUT_STARTED, EMAIL_LEFT, PAGE_VIEW, PURCHASE, SESSION_GAP
from clicktrail.llm.store import saved
from clicktrail.operators.sessions import CLIENT, assign_sessions
from clicktrail.operators.slices import DEFAULT_SLICER, TimeSlicer

COUNTED = {"page_views": PAGE_VIEW, "add_to_carts": ADD_TO_CART, "checkouts_started": CHECKOUT_STARTED, "emails_left": EMAIL_LEFT}
COUNTS = ("events", *COUNTED)


def purchase_moments(staged: DataFrame, gap: timedelta = SESSION_GAP, slicer: TimeSlicer = DEFAULT_SLICER) -> DataFrame:
    """Every moment of every session up to its first purchase, and whether one follows.

    A moment is a distinct event time.  Its counts cover the session's events up to
    and including it, so nothing in a row but ``purchased`` knows what comes later.
    Counts run within time slices and go on from the totals of earlier slices, so a
    session that never pauses does not fill one task.
    """
    session = [CLIENT, "session_id"]
    # Written once, as finding the sessions costs far more than reading them again.
    tagged = saved(assign_sessions(staged, gap, slicer, keep=("channel", "device")), "session-events")
    named = lambda name: F.count_if(F.col("event_name") == name)
    moments = tagged.groupBy(*session, "ts").agg(F.count(F.lit(1)).alias("events"), *[named(name).alias(c) for c, name in COUNTED.items()])
    moments = slicer.slice_of(moments, [CLIENT], "ts")
    order = F.struct("ts", F.coalesce("pkey", F.lit("")), "channel", "device")
    about = tagged.groupBy(*session).agg(
        F.min("ts").alias("start"),
        F.min(F.when(F.col("event_name") == PURCHASE, F.col("ts"))).alias("bought"),
        named(PURCHASE).alias("purchases"),
        F.min_by("channel", order).alias("channel"),
        F.min_by("device", order).alias("device"),
    )
    earlier = Window.partitionBy(CLIENT).orderBy("session_id").rowsBetween(Window.unboundedPreceding, -1)
    about = about.withColumn("earlier_purchases", F.coalesce(F.sum("purchases").over(earlier), F.lit(0))).drop("purchases")

    before = Window.partitionBy(*session).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = moments.groupBy(*session, "_slice").agg(*[F.sum(c).alias(c) for c in COUNTS])
    slices = slices.select(*session, "_slice", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in COUNTS])
    within = Window.partitionBy(*session, "_slice").orderBy("ts").rowsBetween(Window.unboundedPreceding, 0)
    moments = moments.select(*session, "_slice", "ts", *[F.sum(c).over(within).alias(c) for c in COUNTS])
    rows = moments.join(slices, [*session, "_slice"]).join(about, session).where("bought is null or ts < bought")
    return rows.select(
        *session,
        F.col("ts").alias("cut_ts"),
        *[(F.col(c) + F.col(f"{c}_before")).alias(c) for c in COUNTS],
        ((F.unix_micros("ts") - F.unix_micros("start")) / 1e6).alias("seconds"),
        "channel",
        "device",
        (F.col("session_id") - 1).alias("earlier_sessions"),
        "earlier_purchases",
        F.col("bought").isNotNull().alias("purchased"),
    )


def fit(moments: DataFrame) -> PipelineModel:
    """Logistic regression on labelled moments; each session weighs the same."""
    sizes = moments.groupBy(CLIENT, "session_id").agg((1 / F.count(F.lit(1))).alias("weight"))
    stages = [
        FeatureHasher(inputCols=["channel", "device"], outputCol="names", numFeatures=256),
        VectorAssembler(inputCols=[*_MEASURES, "names"], outputCol="features"),
        LogisticRegression(labelCol="label", weightCol="weight", regParam=1e-3, maxIter=50),
    ]
    labelled = _measured(moments.join(sizes, [CLIENT, "session_id"])).withColumn("label", F.col("purchased").cast("double"))
    return Pipeline(stages=stages).fit(labelled)


def score(moments: DataFrame, model: PipelineModel) -> DataFrame:
    """``moments`` with ``score``, the chance of a purchase later in the session."""
    scored = model.transform(_measured(moments))
    return scored.select(*moments.columns, vector_to_array("probability")[1].alias("score"))


_MEASURES = [f"log_{c}" for c in (*COUNTS, "seconds", "earlier_sessions", "earlier_purchases")] + ["carted", "checking_out"]


def _measured(moments: DataFrame) -> DataFrame:
    """Counts on a log scale, and what has happened at all."""
    logs = {name: F.log1p(name.removeprefix("log_")) for name in _MEASURES if name.startswith("log_")}
    return moments.withColumns(logs | {"carted": (F.col("add_to_carts") > 0).cast("int"), "checking_out": (F.col("checkouts_started") > 0).cast("int")})
