"""Clickstream analytics: clean shop events, rebuild browsing sessions, and measure
conversion."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.clock import parse_event_time, seconds_between
from ..functions.strings import blank_to_null, is_decimal_text, strip

CART_TYPES = ("cart", "add_to_cart", "addtocart")
TEXT_FIELDS = ("product_id", "category", "device_type", "traffic_source")


@dataclass(frozen=True)
class SessionRules:
    """How events are cleaned and sessions measured.

    The default rules drop events without a user, lower-case event types, floor durations to
    whole minutes, call a session converted when it has a purchase and take device and source
    from its first event. ``dataframe_rules()`` keeps user-less events as user ``''``, keeps
    the case of types, uses fractional minutes, calls a session converted when its revenue is
    above zero and takes the alphabetically smallest device and source.
    """

    require_user: bool = True
    fold_case: bool = True
    fractional_minutes: bool = False
    converted_by_revenue: bool = False
    first_event_attribution: bool = True
    gap_seconds: int = 1800

    @staticmethod
    def dataframe_rules() -> "SessionRules":
        return SessionRules(
            require_user=False,
            fold_case=False,
            fractional_minutes=True,
            converted_by_revenue=True,
            first_event_attribution=False,
        )


DEFAULT_RULES = SessionRules()


def typed_events(raw: DataFrame, rules: SessionRules = DEFAULT_RULES) -> DataFrame:
    """Trimmed, typed events with unreadable times (and, by default, missing users) dropped.

    Repeated deliveries are not removed here; see ``clean_click_events`` and ``sessionize``.
    """
    user = blank_to_null("user_id")
    if not rules.require_user:
        user = F.coalesce(user, F.lit(""))
    etype = blank_to_null("event_type")
    if rules.fold_case:
        etype = F.lower(etype)
    price = strip("price")
    price = F.when(is_decimal_text(price), price.try_cast("double")).otherwise(F.lit(0.0))
    typed = raw.select(
        "event_id",
        user.alias("user_id"),
        parse_event_time("timestamp").alias("ts"),
        etype.alias("event_type"),
        *[blank_to_null(c).alias(c) for c in TEXT_FIELDS[:2]],
        F.coalesce(price, F.lit(0.0)).alias("price"),
        *[blank_to_null(c).alias(c) for c in TEXT_FIELDS[2:]],
    )
    return typed.filter(F.col("user_id").isNotNull() & F.col("ts").isNotNull())


def clean_click_events(raw: DataFrame, rules: SessionRules = DEFAULT_RULES) -> DataFrame:
    """Typed events, one row per event id."""
    return typed_events(raw, rules).dropDuplicates(["event_id"])


def funnel_stage(etype: Column) -> Column:
    return (
        F.when(etype == "view", "view")
        .when(etype.isin(*CART_TYPES), "cart")
        .when(etype == "purchase", "purchase")
        .otherwise("other")
    )


def funnel_counts(events: DataFrame) -> DataFrame:
    """Events and distinct users per funnel stage; all four stages always appear."""
    staged = events.select(funnel_stage(F.col("event_type")).alias("stage"), "user_id")
    counts = staged.groupBy("stage").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users")
    )
    stages = F.explode(F.array(*[F.lit(s) for s in ("view", "cart", "purchase", "other")]))
    all_stages = counts.sparkSession.range(1).select(stages.alias("stage"))
    return all_stages.join(F.broadcast(counts), "stage", "left").select(
        "stage",
        F.coalesce("events", F.lit(0)).cast("bigint").alias("events"),
        F.coalesce("users", F.lit(0)).cast("bigint").alias("users"),
    )


PARTIAL_KEYS = ["user_id", "day", "_bucket"]


def time_bucket(ts: Column, bucket_minutes: int) -> Column:
    """Bucket of the day: minutes since midnight divided by ``bucket_minutes``."""
    return F.floor((F.hour(ts) * 60 + F.minute(ts)) / bucket_minutes).cast("int")


def bucketed_events(events: DataFrame, bucket_minutes: int = 60) -> DataFrame:
    """What sessions need to know of each event, with its ``day`` and time bucket.

    Every event is shuffled with these columns, so only purchases have their price, as ``revenue``.
    """
    etype = F.col("event_type")
    return events.select(
        "event_id", "user_id", "ts", funnel_stage(etype).alias("stage"),
        F.when(etype == "purchase", F.col("price")).alias("revenue"), "device_type", "traffic_source",
        F.to_date("ts").alias("day"), time_bucket(F.col("ts"), bucket_minutes).alias("_bucket"))


def partial_sessions(
    events: DataFrame, rules: SessionRules = DEFAULT_RULES, bucket_minutes: int = 60
) -> DataFrame:
    """Sessions cut at every time-bucket boundary: one row per (user, day, bucket, local
    session), with the partial aggregates that ``stitch_sessions`` merges.

    Repeated deliveries are dropped first; events are then shuffled by (user, day, bucket), and the
    gap window and this aggregate reuse that partitioning.
    """
    # This aggregates within each task before any shuffle, so even an event delivered many times never
    # piles up in one task. Unlike ``distinct``, it lets columns that the caller does not use be pruned.
    ev = bucketed_events(events, bucket_minutes).dropDuplicates([*PARTIAL_KEYS, "event_id"])
    return cut_sessions(ev, rules)


def cut_sessions(ev: DataFrame, rules: SessionRules = DEFAULT_RULES) -> DataFrame:
    """Partial sessions of ``bucketed_events`` that hold each event once.

    Event ids only tell which of several events at one time is a session's first, so they are not
    shuffled unless the rules take device and source from the first event.
    """
    keys = PARTIAL_KEYS
    w = Window.partitionBy(*keys).orderBy("ts")
    prev = F.lag("ts").over(w)
    starts = prev.isNull() | (seconds_between(prev, F.col("ts")) > rules.gap_seconds)
    # Summed up to each time, so that events at one time are in one session in whatever order they come.
    ev = ev.withColumn("_start", starts.cast("int")).withColumn("_local", F.sum("_start").over(w))

    stage = F.col("stage")
    first_key = F.struct("ts", "event_id")
    first_event = [
        F.min(first_key).alias("_first"),
        F.min_by("device_type", first_key).alias("_first_device"),
        F.min_by("traffic_source", first_key).alias("_first_source"),
    ] if rules.first_event_attribution else []
    return ev.groupBy(*keys, "_local").agg(
        F.min("ts").alias("start_time"),
        F.max("ts").alias("end_time"),
        F.count(F.lit(1)).alias("event_count"),
        F.sum("revenue").alias("_revenue"),
        *first_event,
        F.min("device_type").alias("_min_device"),
        F.min("traffic_source").alias("_min_source"),
        F.bool_or(stage == "view").alias("has_view"),
        F.bool_or(stage == "cart").alias("has_cart"),
        F.bool_or(stage == "purchase").alias("has_purchase"),
    )


def stitch_sessions(partial: DataFrame, rules: SessionRules = DEFAULT_RULES) -> DataFrame:
    """Whole sessions from partial sessions.

    A partial session continues the user's earlier ones when it starts on the same day as the latest
    of them ended, within the gap. They may overlap, as those built from separate deliveries do. Those
    of one bucket and delivery are further apart than the gap, so a user has at most (days x buckets
    per day x bucket length / gap) of them per delivery, however many events there are, and one
    window per user stays small. The merge reuses its partitioning.
    """
    w = Window.partitionBy("user_id").orderBy("start_time")
    ended = F.max("end_time").over(w.rowsBetween(Window.unboundedPreceding, -1))
    continues = (F.to_date("_ended") == F.to_date("start_time")) & (
        seconds_between(F.col("_ended"), F.col("start_time")) <= rules.gap_seconds)
    starts = F.when(continues, 0).otherwise(1)
    if rules.first_event_attribution:  # the time of the first event is the start
        partial = partial.withColumn("_first", F.col("_first.event_id"))
    numbered = partial.withColumn("_ended", ended).withColumn("_start", starts).withColumn(
        "session_num",
        F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int"))

    if rules.first_event_attribution:
        first = F.struct("start_time", "_first")
        device, source = F.min_by("_first_device", first), F.min_by("_first_source", first)
    else:
        device, source = F.min("_min_device"), F.min("_min_source")
    s = numbered.groupBy("user_id", "session_num").agg(
        F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
        F.sum("event_count").alias("event_count"),
        F.coalesce(F.sum("_revenue"), F.lit(0.0)).alias("total_revenue"),
        device.alias("device_type"),
        source.alias("traffic_source"),
        F.coalesce(F.bool_or("has_view"), F.lit(False)).alias("has_view"),
        F.coalesce(F.bool_or("has_cart"), F.lit(False)).alias("has_cart"),
        F.coalesce(F.bool_or("has_purchase"), F.lit(False)).alias("has_purchase"),
    )

    seconds = seconds_between(F.col("start_time"), F.col("end_time"))
    if rules.fractional_minutes:
        minutes = (seconds / 60.0).alias("duration_minutes")
    else:
        minutes = F.floor(seconds / 60).cast("int").alias("duration_minutes")
    if rules.converted_by_revenue:
        converted = F.col("total_revenue") > 0
    else:
        converted = F.col("has_purchase")
    return s.select(
        F.format_string("%s_R%03d", F.col("user_id"), F.col("session_num")).alias("session_id"),
        "user_id",
        "session_num",
        "start_time",
        "end_time",
        minutes,
        F.col("event_count").cast("bigint").alias("event_count"),
        converted.alias("converted"),
        "total_revenue",
        "device_type",
        "traffic_source",
        "has_view",
        "has_cart",
        "has_purchase",
    )


def sessionize(
    events: DataFrame,
    rules: SessionRules = DEFAULT_RULES,
    bucket_minutes: int = 60,
) -> DataFrame:
    """One row per (user, session) from typed events.

    A session starts at a user's first event, after a gap strictly over ``gap_seconds``, and
    whenever the calendar date changes.

    No user's events are put in one task: sessions are first built per (user, day, time
    bucket of ``bucket_minutes``), so an automated account that dominates a day is still
    spread over that day's buckets, and then stitched across buckets (``stitch_sessions``).
    """
    return stitch_sessions(partial_sessions(events, rules, bucket_minutes), rules)


def session_summary(sessions: DataFrame) -> DataFrame:
    """Session count, mean minutes and events, conversion rate and revenue per conversion."""
    conv = F.count_if("converted")
    return sessions.agg(
        F.count(F.lit(1)).alias("sessions"),
        F.avg("duration_minutes").cast("double").alias("avg_duration_minutes"),
        F.avg("event_count").cast("double").alias("avg_events"),
        F.try_divide(100.0 * conv, F.count(F.lit(1))).alias("conversion_pct"),
        F.try_divide(F.sum(F.when(F.col("converted"), F.col("total_revenue"))), conv).alias(
            "avg_revenue_per_conversion"
        ),
    )


def conversion_by(sessions: DataFrame, *dims: str | Column) -> DataFrame:
    """Sessions, conversions and conversion rate per value of ``dims`` (null is a group)."""
    return sessions.groupBy(*dims).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if("converted").alias("conversions"),
    ).withColumn("conversion_pct", 100.0 * F.col("conversions") / F.col("sessions"))


def duration_bucket(minutes: Column, edges=(5, 15, 30, 60)) -> Column:
    """Bucket label with inclusive upper bounds: '0-5 min', '5-15 min', ..., '60+ min'."""
    expr = None
    lo = 0
    for hi in edges:
        label = f"{lo}-{hi} min"
        expr = F.when(minutes <= hi, label) if expr is None else expr.when(minutes <= hi, label)
        lo = hi
    return expr.otherwise(f"{edges[-1]}+ min")


def conversion_by_duration(sessions: DataFrame, edges=(5, 15, 30, 60)) -> DataFrame:
    return conversion_by(sessions, duration_bucket(F.col("duration_minutes"), edges).alias(
        "duration_bucket"
    ))


def session_preview(sessions: DataFrame, n: int = 10) -> DataFrame:
    """First ``n`` sessions by user and session number."""
    return sessions.orderBy("user_id", "session_num").limit(n).select(
        "session_id", "user_id", "session_num", "start_time", "duration_minutes",
        "event_count", "converted", "total_revenue",
    )


def duration_quantiles(sessions: DataFrame, qs=(0.5, 0.9, 0.99), accuracy: int = 10000):
    """Approximate quantiles of session minutes (Greenwald-Khanna sketch merged across tasks);
    each answer is an observed duration within rank error ``1 / accuracy``."""
    q = sessions.agg(
        F.percentile_approx("duration_minutes", list(qs), accuracy).alias("v")
    )
    levels = F.array(*[F.lit(float(x)) for x in qs])
    return q.select(F.posexplode("v").alias("i", "v")).select(
        F.element_at(levels, F.col("i") + 1).alias("quantile"),
        F.col("v").cast("double").alias("duration_minutes"),
    )


def funnel_depth(sessions: DataFrame, dim: str) -> DataFrame:
    """Per value of ``dim``: sessions, sessions with a view, with a cart and with a purchase,
    and the share of carting sessions that purchased."""
    agg = sessions.groupBy(dim).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if("has_view").alias("with_view"),
        F.count_if("has_cart").alias("with_cart"),
        F.count_if("has_purchase").alias("with_purchase"),
        F.count_if(F.col("has_cart") & F.col("has_purchase")).alias("_cart_and_purchase"),
    )
    return agg.select(
        dim, "sessions", "with_view", "with_cart", "with_purchase",
        F.try_divide(100.0 * F.col("_cart_and_purchase"), F.col("with_cart")).alias(
            "cart_to_purchase_pct"
        ),
    )
