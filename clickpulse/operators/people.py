"""Devices joined into persons by the logins they share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.functions.columns import is_valid_record
from clickpulse.operators.components import connected_components


def person_devices(log: DataFrame) -> DataFrame:
    """``(mid, person)`` per device; ``person`` is the least device that shared logins lead to.

    Each device is linked to the least one with the same login, not to all of
    them, so a login used on many devices gives one link for each. A null or
    empty login links nothing.
    """
    logins = log.where(is_valid_record()).select(F.col("common.mid").alias("mid"), F.col("common.uid").alias("uid"))
    logins = logins.distinct()
    used = logins.where(F.col("uid") != "")
    links = used.join(used.groupBy("uid").agg(F.min("mid").alias("least")), "uid").select("mid", "least")
    groups = connected_components(links, "mid", "least").select(F.col("node").alias("mid"), F.col("component"))
    devices = logins.select("mid").distinct().join(groups, "mid", "left")
    return devices.select("mid", F.coalesce("component", "mid").alias("person"))
