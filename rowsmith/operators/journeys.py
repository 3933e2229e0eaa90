"""What customers do over several events and visits: baskets, paths to a purchase and returning
week after week."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.clock import wall_seconds
from ..runtime import attach_row, broadcast_if_small
from .sessions import CART_TYPES

DAY_SECONDS = 86400


def baskets(events: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Each set of different products bought in one session: ``products`` (sorted) and ``baskets``
    (sessions that bought exactly these).

    Sessions end after ``gap_seconds`` without an event and at midnight. A user's events within one
    slot of that length and one day always share a session, so they are first reduced to one row per
    slot and product bought; neither busy accounts nor repeated deliveries weigh more after that.
    """
    at = wall_seconds("ts")
    bought = F.when(F.col("event_type") == "purchase", F.col("product_id"))
    slots = events.select("user_id", at.alias("at"), bought.alias("product")).groupBy(
        "user_id", F.floor(F.col("at") / DAY_SECONDS).alias("day"),
        F.floor(F.pmod("at", F.lit(DAY_SECONDS)) / gap_seconds).alias("slot"), "product",
    ).agg(F.min("at").alias("first"), F.max("at").alias("last"))
    by_time = Window.partitionBy("user_id").orderBy("first")
    before = F.max("last").over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    goes_on = (F.col("first") - before <= gap_seconds) & (F.floor(before / DAY_SECONDS) == F.col("day"))
    numbered = slots.withColumn("starts", F.when(goes_on, 0).otherwise(1)).withColumn(
        "session", F.sum("starts").over(by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return (numbered.where("product is not null").groupBy("user_id", "session")
            .agg(F.array_sort(F.collect_set("product")).alias("products"))
            .groupBy("products").agg(F.count(F.lit(1)).alias("baskets")))


def bought_together(sets: DataFrame) -> DataFrame:
    """Support, confidence and lift of every two products that share a basket, from ``baskets``.

    Pairs come from within a basket only, and equal baskets give theirs once. ``sets`` is read three
    times and should be a stored table.
    """
    total = sets.agg(F.sum("baskets").alias("all"))
    single = sets.select(F.explode("products").alias("product"), "baskets").groupBy("product").agg(
        F.sum("baskets").alias("n"))
    first = sets.where(F.size("products") > 1).select(
        "products", "baskets", F.posexplode("products").alias("at", "product_a"))
    later = F.slice("products", F.col("at") + 2, F.size("products"))
    pairs = first.select("product_a", F.explode(later).alias("product_b"), "baskets").groupBy(
        "product_a", "product_b").agg(F.sum("baskets").alias("baskets"))
    single = broadcast_if_small(single)
    for side in ("a", "b"):
        pairs = pairs.join(single.select(F.col("product").alias(f"product_{side}"),
                                         F.col("n").alias(f"n_{side}")), f"product_{side}")
    both, n_a, n_b = F.col("baskets"), F.col("n_a"), F.col("n_b")
    return attach_row(pairs, total).select(
        "product_a", "product_b", "baskets", (both / F.col("all")).alias("support"),
        (both / n_a).alias("confidence_a_to_b"), (both / n_b).alias("confidence_b_to_a"),
        (both.cast("double") * F.col("all") / (n_a.cast("double") * n_b)).alias("lift"))


def attribute_revenue(sessions: DataFrame) -> DataFrame:
    """Revenue per traffic source under three rules: all of it to the first visit of a path, all to
    its last, or equal shares to every visit.

    A path is a converted session and all earlier ones of the user since the conversion before it. A
    window that runs backwards numbers them; every other figure reuses its partitioning by user.
    Sources without credit get 0, and visits after a user's last conversion are in no path.
    """
    backwards = Window.partitionBy("user_id").orderBy(F.col("session_num").desc())
    numbered = sessions.withColumn("path", F.sum(F.col("converted").cast("int")).over(
        backwards.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    path = Window.partitionBy("user_id", "path")
    credited = numbered.select(
        "traffic_source", "converted",
        F.when(F.col("path") > 0, F.sum(F.when(F.col("converted"), F.col("total_revenue"))).over(path))
        .otherwise(0.0).alias("revenue"),
        F.count(F.lit(1)).over(path).alias("visits"),
        F.row_number().over(path.orderBy("session_num")).alias("place"))
    return credited.groupBy("traffic_source").agg(
        F.sum(F.when(F.col("place") == 1, F.col("revenue")).otherwise(0.0)).alias("first_touch_revenue"),
        F.sum(F.when(F.col("converted"), F.col("revenue")).otherwise(0.0)).alias("last_touch_revenue"),
        F.sum(F.col("revenue") / F.col("visits")).alias("shared_revenue"))


def retention(events: DataFrame) -> DataFrame:
    """Per week in which users first came, and per later week: how many of them are active.

    Events are reduced to one row per user and week before anything else, so repeated deliveries and
    busy users make no difference. Weeks start on Monday.
    """
    active = events.select("user_id", F.trunc(F.to_date("ts"), "week").alias("week")).distinct()
    first = active.withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    weeks = first.groupBy("cohort_week", "week").agg(F.count(F.lit(1)).alias("active_users"))
    # the first week of a cohort has all of its users
    everyone = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return weeks.withColumn("cohort_users", everyone).select(
        "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later"),
        "cohort_users", "active_users",
        (100.0 * F.col("active_users") / F.col("cohort_users")).alias("retention_pct"))


def abandoned_carts(events: DataFrame) -> DataFrame:
    """What is still in each user's cart, with time and price of the last time it was put there.

    The last cart, removal or purchase event of a user and product decides. Finding it is a running
    maximum, so repeated deliveries need no extra shuffle and busy users are reduced before this one.
    """
    in_cart = F.col("event_type").isin(*CART_TYPES)
    moves = events.where(F.col("product_id").isNotNull()
                         & (in_cart | F.col("event_type").isin("remove_from_cart", "purchase")))
    last = F.max(F.struct("ts", "event_id", in_cart.alias("in_cart"), "price"))
    return moves.groupBy("user_id", "product_id").agg(last.alias("last")).where("last.in_cart").select(
        "user_id", "product_id", F.col("last.ts").alias("added_at"), "last.price")
