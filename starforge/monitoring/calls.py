"""Match the start and end events of worker calls to detect failures that log no error."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.functions.dates import whole_seconds_between
from starforge.functions.predicates import all_not_null
from starforge.monitoring.lines import ALARM_PERIOD, is_error
from starforge.operators.joins import lookup
from starforge.operators.quantiles import histogram, percentile
from starforge.plans.job_log import logged_rows
from starforge.plans.ledger import EXTRACT
from starforge.star.fact import FACT

CALL_KEY = ["stage", "request_id"]
CALL_TIMEOUT = timedelta(minutes=15)


def call_marks(log: DataFrame) -> DataFrame:
    """Parse log lines into call events with a nullable start time, end time and error ID."""
    message, logged_at = F.col("message"), F.col("ts")
    return log.filter(all_not_null("request_id")).select(
        *CALL_KEY,
        F.when(message.startswith("START"), logged_at).alias("start"),
        F.when(message.startswith("END"), logged_at).alias("end"),
        F.when(is_error(), F.col("log_id")).alias("error_id"),
    )


def _build_call_spans(events: DataFrame) -> DataFrame:
    """Return each started call's first start and the first end at or after it, with no timeout.

    End events are matched with a join rather than collected per call, so a heavily reused request
    ID stays distributed across tasks.
    """
    starts = (
        events.filter(all_not_null("start"))
        .groupBy(*CALL_KEY)
        .agg(F.min("start").alias("started_at"))
    )
    bounds = events.filter(all_not_null("start") | all_not_null("end"))
    ended_at = F.min(F.when(F.col("end") >= F.col("started_at"), F.col("end"))).alias(
        "ended_at"
    )
    return (
        lookup(bounds, starts, CALL_KEY, "inner")
        .groupBy(*CALL_KEY, "started_at")
        .agg(ended_at)
    )


def _is_within_timeout(timeout: timedelta) -> Column:
    return F.col("ended_at") <= F.col("started_at") + F.lit(timeout)


def call_outcomes(
    events: DataFrame, timeout: timedelta = CALL_TIMEOUT, keep: Sequence[str] = ()
) -> DataFrame:
    """Return each call's start, first end within ``timeout``, error count and outcome.

    Duplicate events have no effect. The ``keep`` columns must be constant per call and come last.
    """
    calls = events.groupBy(*CALL_KEY, *keep).agg(
        F.count_distinct("error_id").alias("error_count")
    )
    spans = _build_call_spans(events).withColumn(
        "ended_at", F.when(_is_within_timeout(timeout), F.col("ended_at"))
    )
    outcome = (
        F.when(F.col("started_at").isNull(), "no_start")
        .when(F.col("ended_at").isNull(), "unfinished")
        .when(F.col("error_count") > 0, "failed")
        .otherwise("ok")
    )
    return calls.join(spans, CALL_KEY, "left").select(
        *CALL_KEY,
        "started_at",
        "ended_at",
        "error_count",
        outcome.alias("outcome"),
        *keep,
    )


def call_durations(events: DataFrame, timeout: timedelta = CALL_TIMEOUT) -> DataFrame:
    """Compute started and finished call counts and exact duration percentiles per stage and day.

    All finished calls are included, and ``over_timeout`` counts those that exceeded ``timeout``.
    Durations are whole seconds, so their cardinality per group is low.
    """
    group_cols = ["stage", "start_date"]
    calls = _build_call_spans(events).select(
        "stage",
        F.to_date("started_at").alias("start_date"),
        whole_seconds_between(F.col("started_at"), F.col("ended_at")).alias("seconds"),
        (~_is_within_timeout(timeout)).alias("is_late"),
    )
    count_exprs = F.count("*").alias("calls"), F.count_if("is_late").alias("late")
    return (
        histogram(calls, group_cols, "seconds", *count_exprs)
        .groupBy(*group_cols)
        .agg(
            F.sum("calls").alias("started"),
            F.sum("rows").alias("finished"),
            F.sum("late").alias("over_timeout"),
            percentile("seconds", 50).alias("p50_seconds"),
            percentile("seconds", 95).alias("p95_seconds"),
            F.max("seconds").alias("max_seconds"),
        )
    )


def summarize_refresh_calls(
    log: DataFrame, alerts: DataFrame, monitored_stage: str = EXTRACT
) -> DataFrame:
    """Return the outcome and number of order or fact rows written for each call in the refresh log.

    A call is ``alerted`` if one of its errors falls in an alert period for ``monitored_stage``.
    """
    period_start = F.window("ts", ALARM_PERIOD)["start"].alias("period_start")
    alert_periods = alerts.select("period_start", F.lit(True).alias("is_raised"))
    is_alerted_error = (
        is_error() & (F.col("stage") == monitored_stage) & F.col("is_raised")
    )
    has_failed = F.count_if(is_error()) > 0
    return (
        lookup(log.select("*", period_start), alert_periods, "period_start")
        .groupBy(*CALL_KEY)
        .agg(
            F.min("ts").alias("started_at"),
            F.when(has_failed, "failed").otherwise("ok").alias("outcome"),
            (F.count_if(is_alerted_error) > 0).alias("alerted"),
            F.when(~has_failed, F.max(logged_rows("sales_order", FACT))).alias(
                "order_rows"
            ),
        )
    )
