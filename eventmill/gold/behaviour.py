"""User behaviour: sessions, the purchase funnel, retention and conversion probability."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventmill.events import is_purchase, source
from eventmill.functions.times import micros, micros_between, utc_date
from eventmill.operators.gaps import Sessions
from eventmill.operators.joins import BROADCAST_BYTES, lookup_join
from eventmill.operators.ordered import with_previous
from eventmill.sources.workspace import checkpoint

SESSION_GAP = timedelta(minutes=30)
USER_SESSIONS = Sessions(("user_id",), "event_time", SESSION_GAP)
FUNNEL_STEPS = ("view", "click", "purchase")


def sessionize(events: DataFrame, sessionizer: Sessions = USER_SESSIONS) -> DataFrame:
    """Return one row per session, ignoring events with a null user ID or event time."""
    valid = _user_events(events)
    return count_session_events(
        valid, sessionizer.merge(sessionizer.spans(valid)), sessionizer
    )


def count_session_events(
    events: DataFrame, sessions: DataFrame, sessionizer: Sessions
) -> DataFrame:
    """Add ``event_count`` and ``purchase_count`` to ``sessions``, counting distinct event IDs."""
    deduplicated = (
        sessionizer.assign(events, sessions)
        .groupBy(*sessions.columns, "event_id")
        .agg(F.bool_or(is_purchase()).alias("purchased"))
    )
    return deduplicated.groupBy(*sessions.columns).agg(
        F.count("event_id").alias("event_count"),
        F.count(F.when(F.col("purchased"), F.col("event_id"))).alias("purchase_count"),
    )


def daily_funnel(
    events: DataFrame, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Count the users who reach each step of the view, click, purchase funnel per date.

    Each user-day needs only the first view, the last purchase and whether a click falls between.
    Both timestamps are aggregated before the shuffle. Only clicks are joined to them, and hot user
    keys are salted even when their clicks come in a short burst.
    """
    user_events = _user_events(events).withColumn("event_date", utc_date("event_time"))
    user_day_keys = ["user_id", "event_date"]
    ts = F.col("event_time")
    view, click, purchase = (F.col("event_type") == step for step in FUNNEL_STEPS)
    viewers = checkpoint(
        user_events.filter(view | purchase)
        .groupBy(*user_day_keys)
        .agg(
            F.min(F.when(view, ts)).alias("viewed"),
            F.max(F.when(purchase, ts)).alias("paid"),
        )
        .dropna(subset="viewed")
    )
    clicks = user_events.filter(click).select(*user_day_keys, ts).distinct()
    clickers = (
        lookup_join(clicks, viewers, user_day_keys, broadcast_bytes)
        .filter(ts > F.col("viewed"))
        .groupBy(*user_day_keys)
        .agg(F.max(F.when(F.col("paid") > ts, 3).otherwise(2)).alias("step"))
    )
    user_steps = viewers.select(*user_day_keys, F.lit(1).alias("step")).union(clickers)
    funnel = user_steps.groupBy("event_date").agg(
        F.count_if(F.col("step") == 1).alias("viewers"),
        F.count_if(F.col("step") >= 2).alias("clickers"),
        F.count_if(F.col("step") == 3).alias("buyers"),
    )
    return funnel.withColumn("conversion", F.col("buyers") / F.col("viewers"))


def retention_cohorts(events: DataFrame) -> DataFrame:
    """Compute daily retention for cohorts of users with the same first active date.

    Both windows run over one row per calendar day, regardless of user activity or cohort size.
    """
    days = (
        _user_events(events)
        .select("user_id", utc_date("event_time").alias("day"))
        .distinct()
    )
    cohort_activity = (
        days.withColumn("cohort_date", F.min("day").over(Window.partitionBy("user_id")))
        .groupBy("cohort_date", F.datediff("day", "cohort_date").alias("day_offset"))
        .agg(F.count("*").alias("active_users"))
    )
    cohort_users = F.max("active_users").over(Window.partitionBy("cohort_date"))
    return cohort_activity.select(
        "cohort_date",
        "day_offset",
        cohort_users.alias("cohort_users"),
        "active_users",
        (F.col("active_users") / cohort_users).alias("retention"),
    )


def conversion_probability(
    events: DataFrame, session_gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Compute, per source, the probability that a view or click converts within its session.

    The observed transitions form an absorbing Markov chain with two transient states, so the
    probabilities solve two linear equations. Every session ends, which keeps them solvable.
    """
    counts = _count_transitions(events, session_gap)

    def exit_count(state: str) -> Column:
        return F.greatest(F.col(state) - F.col(f"{state}_{state}"), F.lit(1))

    def build_stats(state: str, other: str) -> Column:
        p_buy, p_switch = (
            F.col(f"{state}_{to}") / exit_count(state) for to in ("purchase", other)
        )
        p_other_buy, p_return = (
            F.col(f"{other}_{to}") / exit_count(other) for to in ("purchase", state)
        )
        p_reach = (p_buy + p_switch * p_other_buy) / (1 - p_switch * p_return)
        return F.struct(
            F.lit(state).alias("event_type"),
            F.col(state).alias("transitions"),
            F.try_divide(f"{state}_purchase", state).alias("direct_probability"),
            F.least(p_reach, F.lit(1.0)).alias("reach_probability"),
        )

    state_stats = F.array(build_stats("view", "click"), build_stats("click", "view"))
    return counts.select("source", F.inline(state_stats)).filter(
        F.col("transitions") > 0
    )


def _count_transitions(events: DataFrame, session_gap: timedelta) -> DataFrame:
    """Count events (``view``, ``click``) and transitions (``view_click`` etc.) per source."""
    event_type = F.col("event_type")
    steps = (
        _user_events(events)
        .filter(event_type.isin(*FUNNEL_STEPS))
        .select(source(), "user_id", "event_time", event_type)
        .distinct()
        .withColumn("stage", F.array_position(F.lit(list(FUNNEL_STEPS)), event_type))
    )
    pairs = with_previous(
        steps, ["source", "user_id"], ["event_time", "stage"], ["event_type"]
    )
    is_same_session = micros_between("previous.event_time", "event_time") < micros(
        session_gap
    )
    previous_state = F.when(is_same_session, F.col("previous.event_type"))
    return pairs.groupBy("source").agg(
        *(F.count_if(event_type == state).alias(state) for state in ("view", "click")),
        *(
            F.count_if((previous_state == state) & (event_type == to)).alias(
                f"{state}_{to}"
            )
            for state in ("view", "click")
            for to in FUNNEL_STEPS
        ),
    )


def _user_events(events: DataFrame) -> DataFrame:
    return events.filter(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
