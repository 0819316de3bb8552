"""Experiment reports: A/B-test audit and readout, and a two-city engagement test.

Inputs: ``ab_participants`` (user, arm, test, device; may repeat) and
``ab_events`` (user, time, event name, details).  The readout follows the
audit: exact repeats removed, users in the treatment arm of two or more test
entries excluded, events kept within seven days of each user's first
registration, then conversion per arm, the pooled z-test and the sample-size
check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.scalars import normal_sf, round_half_even
from marketlens.operators.duplicates import duplicate_rows, key_containment
from marketlens.operators.experiments import (
    arm_balance,
    arm_overlap,
    conversion_by_arm,
    conversion_ztest,
    events_within_horizon,
    exclude_cross_test_users,
    funnel_by_arm,
    sample_adequacy,
    user_event_flags,
)
from marketlens.operators.outliers import trim_by_quantile
from marketlens.operators.profiling import duplicate_profile
from marketlens.operators.relational import union_all
from marketlens.operators.resampling import bootstrap_mean_difference
from marketlens.operators.stats import mann_whitney_u, required_sample_size, two_proportion_z
from marketlens.sources.tables import scan_table

MAIN_TEST = "new_checkout_test"
CONTROL, TREATMENT = "A", "B"
FUNNEL_STEPS = ("registration", "login", "product_page", "product_cart", "purchase")
# Planned design of the main test: baseline conversion and minimum detectable effect.
DESIGN_BASELINE, DESIGN_EFFECT, DESIGN_ALPHA, DESIGN_POWER = 0.30, 0.03, 0.05, 0.8


def _conversion_pct(buyers: str, visitors: str):
    return round_half_even(F.try_divide(F.lit(100.0) * F.col(buyers), F.col(visitors)), 1)


def ab_test_readout(participants: DataFrame, events: DataFrame, test_name: str = MAIN_TEST,
                    horizon_days: int = 7, cleaned: bool = True) -> DataFrame:
    """Readout of one test in one row.

    Conversion per arm (1 digit, halves to even), lift in points, the pooled
    one-sided z-test on the unrounded counts, the required users per arm and
    whether both arms reach it.  With ``cleaned`` (the default) exact
    repeats are removed, cross-test treatment users are excluded and only
    events within the horizon after registration count; without it every
    participant of the test and every event count.
    """
    if cleaned:
        members = exclude_cross_test_users(participants, test_name, TREATMENT).select("arm", "user_id").distinct()
        kept = events_within_horizon(events.distinct(), horizon_days)
    else:
        members = participants.where(F.col("ab_test") == test_name).select("arm", "user_id").distinct()
        kept = events
    flags = user_event_flags(kept, ["purchase"])
    g = members.join(flags, "user_id", "inner").groupBy("arm").agg(
        F.count(F.lit(1)).alias("visitors"), F.sum("__has_0").alias("buyers")
    )
    a, b = F.col("arm") == CONTROL, F.col("arm") == TREATMENT
    row = g.agg(
        F.coalesce(F.sum(F.when(a, F.col("visitors"))), F.lit(0)).cast("bigint").alias("visitors_a"),
        F.coalesce(F.sum(F.when(a, F.col("buyers"))), F.lit(0)).cast("bigint").alias("buyers_a"),
        F.coalesce(F.sum(F.when(b, F.col("visitors"))), F.lit(0)).cast("bigint").alias("visitors_b"),
        F.coalesce(F.sum(F.when(b, F.col("buyers"))), F.lit(0)).cast("bigint").alias("buyers_b"),
    )
    z, _ = two_proportion_z(F.col("buyers_a"), F.col("visitors_a"), F.col("buyers_b"), F.col("visitors_b"))
    required = required_sample_size(DESIGN_BASELINE, DESIGN_EFFECT, DESIGN_ALPHA, DESIGN_POWER)
    out = row.select(
        "visitors_a", "buyers_a", _conversion_pct("buyers_a", "visitors_a").alias("conv_a"),
        "visitors_b", "buyers_b", _conversion_pct("buyers_b", "visitors_b").alias("conv_b"),
        z.alias("z"),
    )
    return out.select(
        "visitors_a", "buyers_a", "conv_a", "visitors_b", "buyers_b", "conv_b",
        (F.col("conv_b") - F.col("conv_a")).alias("lift_pts"),
        "z", normal_sf(F.col("z")).alias("p_value"),
        (normal_sf(F.col("z")) < F.lit(DESIGN_ALPHA)).alias("reject"),
        F.lit(required).cast("bigint").alias("required"),
        ((F.col("visitors_a") >= required) & (F.col("visitors_b") >= required)).alias("adequate"),
    )


def city_engagement_test(usage: DataFrame, x: str = "X", y: str = "Y", upper: float = 0.99,
                         alpha: float = 0.05) -> DataFrame:
    """Do users of city ``x`` engage more than those of city ``y``?

    ``usage`` holds ``user_id, city, hours``.  Hours are trimmed at the
    pooled interpolated ``upper`` quantile, inclusive (NULL hours dropped),
    then a one-sided rank-sum test is run.  ``repeated_users`` counts user
    ids found on more than one input row; such rows are kept.
    """
    repeated = usage.groupBy("user_id").agg(F.count(F.lit(1)).alias("__n")).agg(
        F.count_if(F.col("__n") > 1).cast("bigint").alias("repeated_users"))
    kept = trim_by_quantile(usage.where(F.col("hours").isNotNull()), "hours", upper=upper, inclusive=True)
    test = mann_whitney_u(kept, "hours", "city", x, y, "greater", alpha)
    return repeated.crossJoin(test).select(
        "repeated_users", F.col("n1").alias("n_x"), F.col("n2").alias("n_y"), "u", "z", "p_value", "reject")


def _ab(spark: SparkSession, root: str):
    return scan_table(spark, root, "ab_participants"), scan_table(spark, root, "ab_events")


def run_ab_arm_balance(spark: SparkSession, root: str) -> DataFrame:
    """Arm sizes of every test under ``root``."""
    return arm_balance(scan_table(spark, root, "ab_participants"))


def run_ab_arm_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Users in more than one arm of a test under ``root``."""
    return arm_overlap(scan_table(spark, root, "ab_participants"))


def run_ab_exclude_cross_test_users(spark: SparkSession, root: str) -> DataFrame:
    """Participants of the main test without cross-test treatment users."""
    return exclude_cross_test_users(scan_table(spark, root, "ab_participants"), MAIN_TEST, TREATMENT)


def run_ab_events_within_horizon(spark: SparkSession, root: str) -> DataFrame:
    """Events within seven days of each user's first registration."""
    return events_within_horizon(scan_table(spark, root, "ab_events"), 7)


def run_ab_conversion_by_arm(spark: SparkSession, root: str) -> DataFrame:
    """Uncleaned conversion per arm of the main test."""
    return conversion_by_arm(*_ab(spark, root), MAIN_TEST)


def run_ab_conversion_ztest(spark: SparkSession, root: str) -> DataFrame:
    """Pooled z-test on the uncleaned conversion of the main test."""
    return conversion_ztest(conversion_by_arm(*_ab(spark, root), MAIN_TEST), CONTROL, TREATMENT)


def run_ab_sample_adequacy(spark: SparkSession, root: str) -> DataFrame:
    """Observed against required users per test and arm."""
    return sample_adequacy(scan_table(spark, root, "ab_participants"), DESIGN_BASELINE, DESIGN_EFFECT,
                           DESIGN_ALPHA, DESIGN_POWER)


def run_ab_test_readout(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned readout of the main test."""
    return ab_test_readout(*_ab(spark, root))


def run_ab_funnel_by_arm(spark: SparkSession, root: str) -> DataFrame:
    """Funnel per test and arm."""
    return funnel_by_arm(*_ab(spark, root), FUNNEL_STEPS)


def run_ab_user_key_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Distinct users of participants and events, and how many they share."""
    p, e = _ab(spark, root)
    c = key_containment(p.select("user_id"), e.select("user_id"))
    return c.select(
        (F.col("left_only") + F.col("both")).alias("participant_users"),
        (F.col("right_only") + F.col("both")).alias("event_users"),
        F.col("both").alias("common_users"),
        F.col("left_only").alias("participants_without_events"),
        F.col("right_only").alias("events_without_participants"),
    )


def run_ab_events_duplicate_profile(spark: SparkSession, root: str) -> DataFrame:
    """Surplus rows of the A/B events, whole rows and per column."""
    return duplicate_profile(scan_table(spark, root, "ab_events"))


def run_ab_participant_duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Participant rows whose (user, test) repeats."""
    p = scan_table(spark, root, "ab_participants")
    return duplicate_rows(p, ["user_id", "ab_test"]).select("user_id", "ab_test", "arm", "device", "occurrences")


# The same reports stated in SQL (DuckDB dialect) over tables registered under their own names; the tests compare them.
AB_ARM_BALANCE_SQL = """
WITH t AS (SELECT ab_test, count(DISTINCT user_id) AS n FROM ab_participants GROUP BY ab_test)
SELECT p.ab_test, p.arm, count(DISTINCT p.user_id)::BIGINT AS users, 100.0 * count(DISTINCT p.user_id) / t.n AS pct
FROM ab_participants p JOIN t USING (ab_test) GROUP BY p.ab_test, p.arm, t.n
"""

AB_ARM_OVERLAP_SQL = """
SELECT ab_test, user_id, count(DISTINCT arm)::BIGINT AS arms FROM ab_participants
GROUP BY ab_test, user_id HAVING count(DISTINCT arm) > 1
"""

AB_EXCLUDE_CROSS_TEST_USERS_SQL = """
WITH p AS (SELECT DISTINCT * FROM ab_participants),
x AS (SELECT user_id FROM p WHERE arm = 'B' GROUP BY user_id HAVING count(*) >= 2)
SELECT DISTINCT user_id, arm, device FROM p
WHERE ab_test = 'new_checkout_test' AND user_id NOT IN (SELECT user_id FROM x)
"""

AB_EVENTS_WITHIN_HORIZON_SQL = """
WITH a AS (SELECT user_id, min(event_dt) AS registered_at FROM ab_events WHERE event_name = 'registration'
           GROUP BY user_id),
d AS (SELECT e.*, a.registered_at,
             floor((epoch_us(e.event_dt) - epoch_us(a.registered_at)) / 86400000000)::BIGINT AS days
      FROM ab_events e JOIN a USING (user_id))
SELECT user_id, event_dt, event_name, details, registered_at, days FROM d WHERE days <= 6
"""

_CONVERSION = """
WITH m AS (SELECT DISTINCT arm, user_id FROM ab_participants WHERE ab_test = 'new_checkout_test'),
u AS (SELECT user_id, max(CASE WHEN event_name = 'purchase' THEN 1 ELSE 0 END) AS bought FROM ab_events
      GROUP BY user_id),
c AS (SELECT arm, count(*) AS visitors, sum(bought) AS buyers FROM m JOIN u USING (user_id) GROUP BY arm)
"""

AB_CONVERSION_BY_ARM_SQL = _CONVERSION + """
SELECT arm, visitors::BIGINT AS visitors, buyers::BIGINT AS buyers,
       round_even(CAST(100.0 * buyers / visitors AS DECIMAL(38,10)), 1)::DOUBLE AS conversion_pct
FROM c
"""

AB_SAMPLE_ADEQUACY_SQL = """
SELECT ab_test, arm, count(DISTINCT user_id)::BIGINT AS observed, 3763::BIGINT AS required,
       count(DISTINCT user_id) >= 3763 AS adequate
FROM ab_participants GROUP BY ab_test, arm
"""

AB_FUNNEL_BY_ARM_SQL = """
WITH m AS (SELECT DISTINCT ab_test, arm, user_id FROM ab_participants),
s AS (SELECT * FROM (VALUES ('registration', 1), ('login', 2), ('product_page', 3), ('product_cart', 4),
                            ('purchase', 5)) t(event_name, step)),
n AS (SELECT ab_test, arm, count(*) AS n FROM m GROUP BY ab_test, arm),
hit AS (SELECT DISTINCT m.ab_test, m.arm, m.user_id, e.event_name FROM m JOIN ab_events e USING (user_id))
SELECT n.ab_test, n.arm, s.event_name, s.step::INTEGER AS step,
       count(hit.user_id)::BIGINT AS users, count(hit.user_id) / n.n AS share
FROM n CROSS JOIN s
LEFT JOIN hit ON hit.ab_test = n.ab_test AND hit.arm = n.arm AND hit.event_name = s.event_name
GROUP BY n.ab_test, n.arm, s.event_name, s.step, n.n
"""

AB_USER_KEY_OVERLAP_SQL = """
WITH p AS (SELECT DISTINCT user_id FROM ab_participants WHERE user_id IS NOT NULL),
e AS (SELECT DISTINCT user_id FROM ab_events WHERE user_id IS NOT NULL)
SELECT (SELECT count(*) FROM p)::BIGINT AS participant_users, (SELECT count(*) FROM e)::BIGINT AS event_users,
       (SELECT count(*) FROM p JOIN e USING (user_id))::BIGINT AS common_users,
       (SELECT count(*) FROM p ANTI JOIN e USING (user_id))::BIGINT AS participants_without_events,
       (SELECT count(*) FROM e ANTI JOIN p USING (user_id))::BIGINT AS events_without_participants
"""

AB_EVENTS_DUPLICATE_PROFILE_SQL = """
SELECT '*' AS column_name, (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ab_events)))::BIGINT AS surplus
FROM ab_events
UNION ALL SELECT 'user_id', (count(*) - (SELECT count(*) FROM (SELECT DISTINCT user_id FROM ab_events)))::BIGINT FROM ab_events
UNION ALL SELECT 'event_dt', (count(*) - (SELECT count(*) FROM (SELECT DISTINCT event_dt FROM ab_events)))::BIGINT FROM ab_events
UNION ALL SELECT 'event_name', (count(*) - (SELECT count(*) FROM (SELECT DISTINCT event_name FROM ab_events)))::BIGINT FROM ab_events
UNION ALL SELECT 'details', (count(*) - (SELECT count(*) FROM (SELECT DISTINCT details FROM ab_events)))::BIGINT FROM ab_events
"""

AB_PARTICIPANT_DUPLICATE_ROWS_SQL = """
SELECT p.user_id, p.ab_test, p.arm, p.device, k.n::BIGINT AS occurrences
FROM ab_participants p JOIN (
  SELECT user_id, ab_test, count(*) AS n FROM ab_participants GROUP BY user_id, ab_test HAVING count(*) > 1) k
ON p.user_id IS NOT DISTINCT FROM k.user_id AND p.ab_test IS NOT DISTINCT FROM k.ab_test
"""


def ab_cleaning_attrition(participants: DataFrame, events: DataFrame, test_name: str = MAIN_TEST, horizon_days: int = 7) -> DataFrame:
    """Rows and users of participants and events at each cleaning step of the readout, and what each step removes."""
    of_test = participants.where(F.col("ab_test") == test_name)
    eligible = exclude_cross_test_users(participants, test_name, TREATMENT)
    distinct = events.distinct()
    of_eligible = distinct.join(eligible.select("user_id").distinct(), "user_id", "left_semi")
    stages = {
        "ab_participants": [("raw", of_test), ("distinct", of_test.distinct()), ("eligible", eligible)],
        "ab_events": [("raw", events), ("distinct", distinct), ("eligible", of_eligible), ("horizon", events_within_horizon(of_eligible, horizon_days))],
    }
    figures = [df.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("user_id").alias("users")).select(
        F.lit(table).alias("table_name"), F.lit(stage).alias("stage"), F.lit(order).alias("stage_order"), "rows", "users")
        for table, steps in stages.items() for order, (stage, df) in enumerate(steps, 1)]
    before = lambda c: F.lag(c).over(Window.partitionBy("table_name").orderBy("stage_order"))  # seven rows in all
    removed = lambda c: F.coalesce(before(c) - F.col(c), F.lit(0))
    share = F.when(F.col("stage_order") == 1, 0.0).otherwise(F.try_divide(100.0 * removed("rows"), before("rows")))
    return union_all(figures).select("*", removed("rows").alias("removed_rows"), removed("users").alias("removed_users"), share.alias("removed_pct"))


def ab_spend_lift(participants: DataFrame, events: DataFrame, test_name: str = MAIN_TEST, horizon_days: int = 7) -> DataFrame:
    """Difference in mean spend per visitor between the arms, with a 95% interval from resampled visitors.

    Visitors and their events are those of the cleaned readout.  Prices that are no numbers count as zero.
    """
    members = exclude_cross_test_users(participants, test_name, TREATMENT).select("arm", "user_id").distinct()
    price = F.when(F.col("event_name") == "purchase", F.col("details").try_cast("double"))
    spend = events_within_horizon(events.distinct(), horizon_days).groupBy("user_id").agg(F.coalesce(F.sum(price), F.lit(0.0)).alias("spend"))
    visitors = members.join(spend, "user_id")
    own = lambda arm: F.when(F.col("arm") == arm, F.col("spend"))
    means = visitors.agg(F.count(own(CONTROL)).alias("visitors_a"), F.avg(own(CONTROL)).alias("mean_a"), F.count(own(TREATMENT)).alias("visitors_b"), F.avg(own(TREATMENT)).alias("mean_b"))
    return means.crossJoin(bootstrap_mean_difference(visitors, "spend", "arm", CONTROL, TREATMENT, "user_id")).select(
        "visitors_a", "mean_a", "visitors_b", "mean_b", (F.col("mean_b") - F.col("mean_a")).alias("diff"), "lower", "upper")


def run_ab_cleaning_attrition(spark: SparkSession, root: str) -> DataFrame:
    """What each cleaning step of the main test's readout keeps and removes."""
    return ab_cleaning_attrition(*_ab(spark, root))


def run_ab_spend_lift(spark: SparkSession, root: str) -> DataFrame:
    """Spend per visitor in the arms of the main test."""
    return ab_spend_lift(*_ab(spark, root))


AB_CLEANING_ATTRITION_SQL = f"""
WITH p AS (SELECT * FROM ab_participants WHERE ab_test = 'new_checkout_test'), el AS ({AB_EXCLUDE_CROSS_TEST_USERS_SQL}),
e AS (SELECT DISTINCT * FROM ab_events), ee AS (SELECT * FROM e WHERE user_id IN (SELECT user_id FROM el)),
a AS (SELECT user_id, min(event_dt) AS start FROM ee WHERE event_name = 'registration' GROUP BY 1),
h AS (SELECT ee.user_id FROM ee JOIN a USING (user_id) WHERE floor((epoch_us(event_dt) - epoch_us(start)) / 86400000000) <= 6),
s AS (SELECT 'ab_participants' AS t, 'raw' AS stage, 1 AS n, count(*) AS r, count(DISTINCT user_id) AS u FROM p
  UNION ALL SELECT 'ab_participants', 'distinct', 2, count(*), count(DISTINCT user_id) FROM (SELECT DISTINCT * FROM p)
  UNION ALL SELECT 'ab_participants', 'eligible', 3, count(*), count(DISTINCT user_id) FROM el
  UNION ALL SELECT 'ab_events', 'raw', 1, count(*), count(DISTINCT user_id) FROM ab_events
  UNION ALL SELECT 'ab_events', 'distinct', 2, count(*), count(DISTINCT user_id) FROM e
  UNION ALL SELECT 'ab_events', 'eligible', 3, count(*), count(DISTINCT user_id) FROM ee
  UNION ALL SELECT 'ab_events', 'horizon', 4, count(*), count(DISTINCT user_id) FROM h),
l AS (SELECT *, lag(r) OVER w AS pr, lag(u) OVER w AS pu FROM s WINDOW w AS (PARTITION BY t ORDER BY n))
SELECT t, stage, n, r, u, coalesce(pr - r, 0), coalesce(pu - u, 0), CASE WHEN n = 1 THEN 0.0 WHEN pr > 0 THEN 100.0 * (pr - r) / pr END::DOUBLE FROM l
"""
