"""User-behaviour risk: frequency, time of day and location change per event.

Each event gets three criteria:

* frequency: the user's events in the trailing 30 days (this one and equal
  times included) scores 1 above 50, 0.6 above 20, else 0.2;
* time: WIB hours 23 to 4 inclusive score 1, other hours 0.1;
* location change: 1 when the location differs from the user's previous
  event, else 0 (0 for the first event).

The criteria are then scored by simple additive weighting (SAW) and by the
weighted product (WP) method.

Hot users.  One user may own a large share of all events, so nothing runs over
all of a user's events.  A window partition holds one day of a user and, as
context, the day that leaves the trailing span while it passes; the whole days
between come from a small table of daily counts.  The previous event for the
location change is found the same way: the last event of every user and day is
in that table too, and the first event of a day takes its predecessor from the
latest earlier day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sigaudit.functions.timecols import ntz_epoch_micros, utc_wall_to_wib

LOOKBACK_DAYS = 30
DAY_MICROS = 86_400 * 1_000_000
NIGHT_HOURS = (23, 0, 1, 2, 3, 4)  # WIB hours that count as unusual
DEFAULT_WEIGHTS = (0.4, 0.2, 0.4)  # frequency, time, location change
CRITERIA = ("frequency", "time", "location_change")


def activity_from_events(events: DataFrame) -> DataFrame:
    """Activity rows from the event log: WIB time and a location code.

    ``ts`` is a UTC wall-clock time; the location is the integer ``k`` of the
    JSON ``props`` modulo 3, as text.
    """
    k = F.get_json_object("props", "$.k").try_cast("int")
    return events.select(
        "event_id", "user_id", "ts",
        utc_wall_to_wib(F.col("ts")).alias("wib"),
        (k % 3).cast("string").alias("location"),
    )


def behaviour_risk(activity: DataFrame, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Criteria per event: ``frequency``, ``time``, ``location_change``."""
    span = lookback_days * DAY_MICROS
    micros = ntz_epoch_micros("ts")
    base = activity.withColumn("_t", micros).withColumn("_day", F.floor(F.col("_t") / F.lit(DAY_MICROS)))

    # An event counts until the span has passed since it, so it joins that later day at the moment it leaves.
    leaving = (base.filter(F.col("_day").isNotNull()).withColumn("_t", F.col("_t") + span)
               .withColumn("_day", F.col("_day") + lookback_days).withColumn("_target", F.lit(False)))
    both = base.withColumn("_target", F.lit(True)).unionByName(leaving)
    day = Window.partitionBy("user_id", "_day")
    so_far = day.orderBy("_t").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    before = day.orderBy("_t").rangeBetween(Window.unboundedPreceding, -1)
    gone = F.when(~F.col("_target"), 1)
    counted = both.withColumn(
        "_edges", F.count(F.when(F.col("_target"), 1)).over(so_far) + F.count(gone).over(day) - F.count(gone).over(before)
    ).filter("_target")

    # Previous event's location: within the day by lag, across days by the
    # last event of the latest earlier day of the same user.
    # Events without a time sort after all timed events of their user.
    order = [F.col("_t").asc_nulls_last(), F.col("event_id").asc_nulls_last()]
    daily = base.groupBy("user_id", "_day").agg(
        F.count(F.lit(1)).alias("_n"), F.max_by("location", F.struct("_t", "event_id")).alias("_last_loc"))
    by_day = Window.partitionBy("user_id").orderBy(F.col("_day").asc_nulls_last())
    carry = daily.select(
        F.col("user_id").alias("_c_user"), F.col("_day").alias("_c_day"),
        F.when(F.col("_day").isNotNull(), F.sum("_n").over(by_day.rangeBetween(1 - lookback_days, 0)) - F.col("_n")).alias("_between"),
        F.lag("_last_loc").over(by_day).alias("_carry_loc"),
        (F.row_number().over(by_day) > 1).alias("_has_carry"))
    in_day = day.orderBy(*order)
    # Null-safe keys: events without a user or a time still find their carry row.
    same_group = (F.col("user_id").eqNullSafe(F.col("_c_user"))
                  & F.col("_day").eqNullSafe(F.col("_c_day")))
    with_prev = counted.join(carry, same_group, "left") \
        .withColumn("_first", F.row_number().over(in_day) == 1) \
        .withColumn("_prev_loc", F.when(F.col("_first"), F.col("_carry_loc"))
                    .otherwise(F.lag("location").over(in_day))) \
        .withColumn("_has_prev", ~F.col("_first") | F.coalesce(F.col("_has_carry"), F.lit(False)))

    count = F.col("_edges") + F.coalesce("_between", F.lit(0))
    frequency = (F.when(count > 50, F.lit(1.0)).when(count > 20, F.lit(0.6))
                 .otherwise(F.lit(0.2)))
    time = F.when(F.hour("wib").isin(*NIGHT_HOURS), F.lit(1.0)).otherwise(F.lit(0.1))
    changed = F.when(F.col("_has_prev") & ~F.col("location").eqNullSafe(F.col("_prev_loc")), F.lit(1.0)) \
        .otherwise(F.lit(0.0))
    return with_prev.select("event_id", "user_id", frequency.alias("frequency"), time.alias("time"),
                            changed.alias("location_change"))


def round2(x: Column) -> Column:
    """Round to two places, half to even on the scaled value."""
    return F.rint(x * F.lit(100.0)) / F.lit(100.0)


def saw_expression(weights=DEFAULT_WEIGHTS, criteria=CRITERIA) -> Column:
    total = None
    for w, c in zip(weights, criteria):
        term = F.col(c) * F.lit(float(w))
        total = term if total is None else total + term
    return total


def saw_scores(criteria_df: DataFrame, weights=DEFAULT_WEIGHTS, criteria=CRITERIA) -> DataFrame:
    """``saw``: weighted sum of the criteria, rounded to two places."""
    return criteria_df.withColumn("saw", round2(saw_expression(weights, criteria)))


def wp_scores(criteria_df: DataFrame, weights=DEFAULT_WEIGHTS, criteria=CRITERIA) -> DataFrame:
    """``wp``: product of powers over the batch maximum, rounded to two places.

    Zero criteria become 0.01.  The batch maximum and sum are scalar
    subqueries, computed once with partial aggregates.
    """
    raw = None
    for w, c in zip(weights, criteria):
        base = F.when(F.col(c) == 0, F.lit(0.01)).otherwise(F.col(c))
        term = F.pow(base, F.lit(float(w)))
        raw = term if raw is None else raw * term
    with_raw = criteria_df.withColumn("_raw_wp", raw)
    batch = with_raw.select(F.struct(F.max("_raw_wp").alias("top"), F.sum("_raw_wp").alias("total"))).scalar()
    top, total = batch.getField("top"), batch.getField("total")
    scaled = F.when(total > 0, F.col("_raw_wp") / top).otherwise(F.col("_raw_wp"))
    return with_raw.withColumn("wp", round2(scaled)).drop("_raw_wp")


def risk_label(score: Column) -> Column:
    return (F.when(score >= 0.7, F.lit("CRITICAL")).when(score >= 0.4, F.lit("WARNING"))
            .otherwise(F.lit("SAFE")))


def compare_risk_methods(criteria_df: DataFrame, weights=DEFAULT_WEIGHTS, criteria=CRITERIA) -> DataFrame:
    """SAW and WP side by side, each labelled from its rounded score."""
    scored = wp_scores(saw_scores(criteria_df, weights, criteria), weights, criteria)
    return scored.withColumn("saw_label", risk_label(F.col("saw"))).withColumn(
        "wp_label", risk_label(F.col("wp")))
