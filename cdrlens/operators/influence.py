"""How much of the call network's attention ends at each subscriber.

Influence is the share of a long walk spent at a subscriber. The walk follows a call of the current
subscriber with probability ``FOLLOW`` and else jumps to any subscriber; from one who calls nobody it
always jumps. So those count who are called by many, and by subscribers who count themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdrlens.schema import VOICE
from cdrlens.session import stored

FOLLOW = 0.85
TOLERANCE = 2e-5
STEPS_PER_JOB = 4


def _passed_on(weights: DataFrame, links: DataFrame) -> DataFrame:
    """One step: everybody's weight is 1 and what its callers pass on. ``before`` is the earlier weight, if there was one."""
    linked = links.join(weights.select("phone_num", "weight"), "phone_num")
    received = linked.groupBy(F.col("to").alias("phone_num")).agg(
        F.sum(F.col("share") * F.col("weight")).alias("received"),
        F.max(F.when(F.col("phone_num") == F.col("to"), F.col("weight"))).alias("before"),
    )
    return received.select("phone_num", (1 + FOLLOW * F.col("received")).alias("weight"), "before")


def subscriber_influence(history: DataFrame) -> DataFrame:
    """Per subscriber in a voice call with somebody else: calls made and received, and influence.

    Influences sum to 1. Jumps reach all subscribers alike, so influence is in proportion to the weights
    w = 1 + FOLLOW * (what callers pass on). Those who call nobody pass nothing on, so the callers' weights
    are found first, from the calls among callers; one more step over all calls gives everybody's. If no
    weight changes by more than m in a step, each is within m of the solution in relation to its size, as
    all later changes sum to less than m * w.
    """
    calls = history.where((F.col("call_type") == VOICE) & (F.col("caller_num") != F.col("receiver_num")))
    pairs = stored(calls.groupBy("caller_num", "receiver_num").agg(F.count("*").alias("n")), "call-pairs")
    made = pairs.select(F.col("caller_num").alias("phone_num"), F.col("n").alias("made"), F.lit(0).alias("received"))
    got = pairs.select(F.col("receiver_num").alias("phone_num"), F.lit(0).alias("made"), F.col("n").alias("received"))
    totals = made.unionByName(got).groupBy("phone_num")
    subscribers = stored(totals.agg(F.sum("made").alias("calls_made"), F.sum("received").alias("calls_received")), "subscribers")

    callers = stored(subscribers.where("calls_made > 0").select("phone_num", "calls_made"), "callers")
    shares = pairs.withColumnRenamed("caller_num", "phone_num").join(callers, "phone_num")
    links = shares.select("phone_num", F.col("receiver_num").alias("to"), (F.col("n") / F.col("calls_made")).alias("share"))
    # A link to oneself that passes nothing keeps those in the table whom nobody calls.
    own = callers.select("phone_num", F.col("phone_num").alias("to"), F.lit(0.0).alias("share"))
    among = links.join(callers.select(F.col("phone_num").alias("to")), "to", "left_semi")
    among = stored(among.unionByName(own), "caller-links")

    # All start from the weight that would be right if all callers were called alike.
    calling = among.agg(F.sum("share") / F.sum((F.col("phone_num") == F.col("to")).cast("int"))).first()[0] or 0.0
    weights = callers.select("phone_num", F.lit(1 / (1 - FOLLOW * calling)).alias("weight"))
    change = 1.0
    while change > TOLERANCE:
        for _ in range(STEPS_PER_JOB):
            weights = _passed_on(weights, among)
        weights = stored(weights, "caller-weights")
        change = weights.agg(F.max(F.abs(F.col("weight") - F.col("before")))).first()[0] or 0.0

    received = _passed_on(weights, links).select("phone_num", "weight")
    found = subscribers.join(received, "phone_num", "left").withColumn("weight", F.coalesce("weight", F.lit(1.0)))
    found = stored(found, "subscriber-weights")
    total = found.agg(F.sum("weight")).first()[0]
    return found.select("phone_num", "calls_made", "calls_received", (F.col("weight") / F.lit(total)).alias("influence"))
