"""Account opening from sign-up requests."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.functions.parse import strip

OPENING_CAPITAL = Decimal("1000000.00")
MAX_NAME = 80


def open_accounts(signups: DataFrame, accounts: DataFrame) -> DataFrame:
    """Grant one account per new name.

    Names are trimmed and compare ignoring case.  A request is refused when
    its name is blank, longer than 80 code points, already an account, or
    granted to an earlier request (by ``requested_at`` then ``request_id``).
    New ids are ``max(existing id) + request_id``: unique, unused and stable
    across reruns, without a global ordering pass.
    """
    name = strip("username")
    req = signups.select("request_id", "requested_at", name.alias("username"))
    length = F.char_length("username")
    valid = req.filter(F.col("username").isNotNull() & (length > 0) & (length <= MAX_NAME))
    valid = valid.withColumn("_k", F.lower("username"))
    taken = accounts.select(F.lower("username").alias("_k"))
    fresh = valid.join(taken, "_k", "left_anti")
    first = (fresh.groupBy("_k")
             .agg(F.min(F.struct("requested_at", "request_id", "username")).alias("_g"))
             .select("_g.request_id", "_g.username"))
    top = accounts.select(F.coalesce(F.max("user_id"), F.lit(0)).alias("m")).scalar()
    return first.select("request_id", (top + F.col("request_id")).cast("bigint").alias("user_id"), "username",
                        F.lit(OPENING_CAPITAL).cast("decimal(18,2)").alias("total_invest"))
