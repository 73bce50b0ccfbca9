"""How large the audience is over several days, when devices come back, and how many sessions run at once.

All of them start from one row per device and day, or per session, so a hot
device weighs no more than others. Windows without a partition only ever hold
one row per calendar day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.functions.columns import MS_PER_DAY, utc_day
from clickpulse.operators.sequence import number_rows
from clickpulse.operators.sessions import session_pages
from clickpulse.operators.visitors import valid_entries


def _visit_days(log: DataFrame) -> DataFrame:
    """``(mid, d)``: the days on which each device has an entry, as days since 1970."""
    return valid_entries(log).select("mid", F.floor(F.col("ts") / MS_PER_DAY).cast("int").alias("d")).distinct()


def trailing_unique_devices(log: DataFrame, n: int = 7) -> DataFrame:
    """Distinct devices with an entry on each calendar day or the ``n - 1`` before it: ``(day, devices)``.

    A visit counts for ``n`` days, or until the device's next visit takes over. So
    a device never counts twice, and a running sum of the devices that begin and
    cease to count replaces distinct counts over overlapping windows.
    """
    own = Window.partitionBy("mid").orderBy("d")
    until = F.least(F.col("d") + n, F.coalesce(F.lead("d").over(own), F.col("d") + n))
    spans = _visit_days(log).select("d", until.alias("until"))
    steps = spans.select(F.inline(F.array(F.struct(F.col("d"), F.lit(1).alias("step")), F.struct(F.col("until").alias("d"), F.lit(-1).alias("step")))))
    steps = steps.groupBy("d").agg(F.sum("step").alias("step"), F.count(F.when(F.col("step") > 0, 1)).alias("visits"))
    visited = steps.where("visits > 0").agg(F.min("d").alias("first"), F.max("d").alias("last")).where("first is not null")
    days = visited.select(F.explode(F.sequence("first", "last")).alias("d"))
    total = F.sum(F.coalesce("step", F.lit(0))).over(Window.orderBy("d"))
    return days.join(steps, "d", "left").select(
        F.date_format(F.date_from_unix_date("d"), "yyyyMMdd").alias("day"), total.cast("bigint").alias("devices")
    )


def return_time_curve(log: DataFrame) -> DataFrame:
    """The share of devices not yet back ``n`` days after their first visit: ``(n, at_risk, returned, share)``.

    A device that hasn't come back counts for as many days as the log lets it be
    watched, so recent devices don't look lost. ``at_risk`` are those watched for
    ``n`` days or more without an earlier return, and ``share`` is the product of
    the shares that stay away on each day (the product-limit estimate).
    """
    own = Window.partitionBy("mid").orderBy("d")
    days = _visit_days(log).select("d", F.lead("d").over(own).alias("next"), F.row_number().over(own).alias("visit"))
    # One row per first day and first return leaves the devices behind.
    firsts = days.groupBy("d", "next", "visit").agg(F.count(F.lit(1)).alias("devices"))
    last = firsts.agg(F.max("d").alias("last"))
    after = firsts.where("visit = 1").crossJoin(F.broadcast(last)).groupBy((F.coalesce("next", "last") - F.col("d")).alias("n"))
    counts = after.agg(
        F.sum("devices").alias("devices"), F.sum(F.when(F.col("next").isNotNull(), F.col("devices"))).alias("returned")
    )
    calendar = counts.agg(F.max("n").alias("most")).where("most > 0").select(F.explode(F.sequence(F.lit(1), "most")).alias("n"))
    at_risk = F.sum(F.coalesce("devices", F.lit(0))).over(Window.orderBy(F.col("n").desc()))
    curve = calendar.join(counts, "n", "left").select("n", at_risk.alias("at_risk"), F.coalesce("returned", F.lit(0)).alias("returned"))
    away = F.product(1 - F.col("returned") / F.col("at_risk")).over(Window.orderBy("n"))
    return curve.select("n", "at_risk", "returned", away.alias("share"))


def concurrent_sessions(log: DataFrame) -> DataFrame:
    """The most sessions open at one millisecond of each UTC day, and the first such one: ``(day, peak, peak_ts)``.

    Sessions open and close in one pass over time, which is cut into ranges that
    take over the number open before them. Midnight is a point in time too, so
    that sessions open across it count on both days.
    """
    end = F.max(F.greatest("ts", F.col("ts") + F.coalesce("during_time", F.lit(0))))
    spans = session_pages(log).groupBy("first_seq").agg(F.min("ts").alias("start"), end.alias("end"))
    steps = spans.select(F.inline(F.array(
        F.struct(F.col("start").alias("t"), F.lit(1).alias("step")), F.struct((F.col("end") + 1).alias("t"), F.lit(-1).alias("step"))
    )))
    nights = steps.agg(F.ceil(F.min("t") / MS_PER_DAY).alias("first"), F.floor(F.max("t") / MS_PER_DAY).alias("last"))
    nights = nights.where("first <= last").select(F.explode(F.sequence("first", "last")).alias("d"))
    points = steps.unionByName(nights.select((F.col("d") * MS_PER_DAY).alias("t"), F.lit(0).alias("step")))
    points = points.groupBy("t").agg(F.sum("step").alias("step"))
    opened = number_rows(points, ["t"], sum_col="step", running_col="open").where("open > 0")
    peak = F.max(F.struct("open", (-F.col("t")).alias("before"))).alias("most")
    return opened.groupBy(utc_day("t").alias("day")).agg(peak).select(
        "day", F.col("most.open").alias("peak"), (-F.col("most.before")).alias("peak_ts")
    )
