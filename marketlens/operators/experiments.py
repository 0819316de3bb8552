"""A/B-test operators: arm balance and overlap, participant cleaning, horizons, conversion and funnels.

Participants are ``(user, arm, test, ...)`` rows; events are ``(user, time,
name, ...)`` rows.  Events are first reduced to one row per user (flags and
anchors, combined on the map side) before they meet the participants, so a
user with a very long event history costs one row in every join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.scalars import elapsed_days, round_half_even, safe_ratio
from marketlens.operators.stats import required_sample_size, required_sample_size_column, two_proportion_z


def arm_balance(participants: DataFrame, test: str = "ab_test", arm: str = "arm", user: str = "user_id") -> DataFrame:
    """Distinct users per test and arm, and their percent of the test's distinct users.

    A user in both arms counts in both, so percents may sum above 100.
    """
    pairs = participants.select(test, arm, user).distinct()
    per_arm = pairs.groupBy(test, arm).agg(F.count(F.lit(1)).alias("users"))
    per_test = participants.select(test, user).distinct().groupBy(test).agg(F.count(F.lit(1)).alias("__n"))
    return per_arm.join(per_test, test, "inner").select(
        test, arm, "users", (F.lit(100.0) * F.col("users") / F.col("__n")).alias("pct")
    )


def arm_overlap(participants: DataFrame, test: str = "ab_test", arm: str = "arm", user: str = "user_id") -> DataFrame:
    """Users found in more than one arm of the same test, with their number of arms."""
    g = participants.groupBy(test, user).agg(F.count_distinct(arm).alias("arms"))
    return g.where(F.col("arms") > 1)


def exclude_cross_test_users(participants: DataFrame, test_name: str, treatment: str = "B",
                             test: str = "ab_test", arm: str = "arm", user: str = "user_id",
                             keep: Sequence[str] = ("user_id", "arm", "device")) -> DataFrame:
    """Distinct participant rows of one test, without users in two or more treatment rows overall.

    After exact repeats are removed, a user with two or more rows in the
    treatment arm, across all tests, is excluded; being in another test's
    control arm is allowed.
    """
    rows = participants.distinct()
    excluded = (
        rows.where(F.col(arm) == treatment).groupBy(user).agg(F.count(F.lit(1)).alias("__b"))
        .where(F.col("__b") >= 2).select(user)
    )
    mine = rows.where(F.col(test) == test_name)
    return mine.join(excluded, user, "left_anti").select(*keep).distinct()


def registration_anchor(events: DataFrame, anchor_event: str = "registration", user: str = "user_id",
                        ts: str = "event_dt", name: str = "event_name") -> DataFrame:
    """Each user's earliest anchor event time, as ``registered_at`` (one row per user)."""
    return events.where(F.col(name) == anchor_event).groupBy(user).agg(F.min(ts).alias("registered_at"))


def events_within_horizon(events: DataFrame, days: int = 7, anchor_event: str = "registration",
                          keep_earlier: bool = True, user: str = "user_id", ts: str = "event_dt",
                          name: str = "event_name") -> DataFrame:
    """Events with whole days since the user's first registration, up to ``days - 1``.

    Days are whole 24-hour periods, floored (one hour before is -1).  Users
    with no registration drop out; earlier events are kept unless
    ``keep_earlier`` is False.  Exactly repeated rows stay repeated.
    """
    anchor = registration_anchor(events, anchor_event, user, ts, name)
    j = events.join(anchor, user, "inner").withColumn("days", elapsed_days("registered_at", ts))
    cond = F.col("days") <= days - 1
    if not keep_earlier:
        cond = cond & (F.col("days") >= 0)
    return j.where(cond).select(*events.columns, "registered_at", "days")


def user_event_flags(events: DataFrame, names: Sequence[str], user: str = "user_id",
                     name: str = "event_name") -> DataFrame:
    """One row per user with an event: a 0/1 flag per event name (map-side combined)."""
    return events.groupBy(user).agg(
        *[F.max(F.when(F.col(name) == n, 1).otherwise(0)).alias(f"__has_{i}") for i, n in enumerate(names)]
    )


def conversion_by_arm(participants: DataFrame, events: DataFrame, test_name: str, goal: str = "purchase",
                      test: str = "ab_test", arm: str = "arm", user: str = "user_id",
                      name: str = "event_name") -> DataFrame:
    """Per arm of a test: visitors (users with an event), buyers (with a goal event), conversion percent.

    Conversion is rounded to 1 digit, halves to even.  A user in both arms
    counts in both.
    """
    members = participants.where(F.col(test) == test_name).select(arm, user).distinct()
    flags = user_event_flags(events, [goal], user, name)
    j = members.join(flags, user, "inner")
    g = j.groupBy(arm).agg(F.count(F.lit(1)).alias("visitors"), F.sum("__has_0").cast("bigint").alias("buyers"))
    return g.select(arm, "visitors", "buyers",
                    round_half_even(F.lit(100.0) * F.col("buyers") / F.col("visitors"), 1).alias("conversion_pct"))


def conversion_ztest(conversion: DataFrame, control: str = "A", treatment: str = "B", alpha: float = 0.05,
                     arm: str = "arm", alternative: str = "larger") -> DataFrame:
    """Pooled z-test on a per-arm conversion table (``visitors``, ``buyers``); one-sided by default."""
    a, b = F.col(arm) == control, F.col(arm) == treatment
    agg = conversion.agg(
        F.coalesce(F.sum(F.when(a, F.col("visitors"))), F.lit(0)).cast("bigint").alias("n_a"),
        F.coalesce(F.sum(F.when(a, F.col("buyers"))), F.lit(0)).cast("bigint").alias("x_a"),
        F.coalesce(F.sum(F.when(b, F.col("visitors"))), F.lit(0)).cast("bigint").alias("n_b"),
        F.coalesce(F.sum(F.when(b, F.col("buyers"))), F.lit(0)).cast("bigint").alias("x_b"),
    )
    z, p = two_proportion_z(F.col("x_a"), F.col("n_a"), F.col("x_b"), F.col("n_b"), alternative)
    return agg.withColumn("z", z).withColumn("p_value", p).withColumn("reject", F.col("p_value") < F.lit(alpha))


def sample_adequacy(participants: DataFrame, baseline: float, effect: float, alpha: float = 0.05,
                    power: float = 0.8, test: str = "ab_test", arm: str = "arm", user: str = "user_id") -> DataFrame:
    """Observed distinct users per test and arm against the users required for the design."""
    required = required_sample_size(baseline, effect, alpha, power)
    g = participants.groupBy(test, arm).agg(F.count_distinct(user).alias("observed"))
    return g.select(test, arm, "observed", F.lit(required).cast("bigint").alias("required"),
                    (F.col("observed") >= F.lit(required)).alias("adequate"))


def sample_adequacy_by_design(participants: DataFrame, designs: DataFrame, alpha: float = 0.05, power: float = 0.8,
                              test: str = "ab_test", arm: str = "arm", user: str = "user_id") -> DataFrame:
    """Observed distinct users per test and arm against each test's own design.

    ``designs`` holds one row per test with ``baseline`` and ``effect``
    columns; tests without a design are left out.
    """
    g = participants.groupBy(test, arm).agg(F.count_distinct(user).alias("observed"))
    j = g.join(designs.select(test, "baseline", "effect"), test, "inner")
    required = required_sample_size_column(F.col("baseline"), F.col("effect"), alpha, power)
    return j.select(test, arm, "observed", required.alias("required"),
                    (F.col("observed") >= required).alias("adequate"))


def funnel_by_arm(participants: DataFrame, events: DataFrame, steps: Sequence[str], test: str = "ab_test",
                  arm: str = "arm", user: str = "user_id", name: str = "event_name") -> DataFrame:
    """Per test, arm and step: distinct participants with at least one event of that step, and their share.

    Steps are counted independently of order and time; a step with no users
    shows 0.  A user in two arms counts in both.
    """
    members = participants.select(test, arm, user).distinct()
    flags = user_event_flags(events, steps, user, name)
    j = members.join(flags, user, "left")
    g = j.groupBy(test, arm).agg(
        F.count(F.lit(1)).alias("__n"),
        *[F.coalesce(F.sum(f"__has_{i}"), F.lit(0)).cast("bigint").alias(f"__s{i}") for i in range(len(steps))],
    )
    per_step = F.array(*[
        F.struct(F.lit(s).alias("event_name"), F.lit(i + 1).alias("step"), F.col(f"__s{i}").alias("users"))
        for i, s in enumerate(steps)
    ])
    out = g.select(test, arm, "__n", F.explode(per_step).alias("s"))
    return out.select(test, arm, "s.event_name", F.col("s.step").cast("int").alias("step"), "s.users",
                      safe_ratio("s.users", "__n").alias("share"))
