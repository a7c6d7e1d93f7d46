"""Error alarm metrics, incident detection and the impact of late-arriving log lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.monitoring.lines import (
    ALARM_PERIOD,
    ALARM_THRESHOLD,
    distinct_lines,
    is_error,
)


def find_breaching_periods(
    errors: DataFrame, period: str = ALARM_PERIOD, threshold: int = ALARM_THRESHOLD
) -> DataFrame:
    """Return periods with at least ``threshold`` errors, given a deduplicated batch or stream."""
    return (
        errors.groupBy(F.window("ts", period))
        .count()
        .filter(F.col("count") >= threshold)
        .select("window.start", "window.end", "count")
        .toDF("period_start", "period_end", "error_count")
    )


def error_counts(log: DataFrame, period: str = ALARM_PERIOD) -> DataFrame:
    """Count log lines and errors per stage and period, omitting empty periods."""
    return (
        distinct_lines(log, "stage", "ts", is_error().alias("is_error"))
        .groupBy("stage", F.window("ts", period)["start"].alias("period_start"))
        .agg(
            F.count("*").alias("line_count"),
            F.count_if("is_error").alias("error_count"),
        )
    )


def detect_incidents(counts: DataFrame, threshold: int = ALARM_THRESHOLD) -> DataFrame:
    """Return when each stage's alarm was raised and cleared, given its ``error_counts``.

    Empty periods leave the alarm state unchanged. An incident is a run of breaching periods plus
    the OK period that clears it, so the number of preceding OK periods identifies it (gaps and
    islands). The window holds one row per period, regardless of log volume.
    """
    is_breach = F.col("error_count") >= threshold
    window = Window.partitionBy("stage").orderBy("period_start")
    prior_ok_count = F.count_if(~is_breach).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        counts.withColumn("incident", prior_ok_count)
        .groupBy("stage", "incident")
        .agg(
            F.min("period_start").alias("raised_at"),
            F.min(F.when(~is_breach, F.col("period_start"))).alias("cleared_at"),
            F.count_if(is_breach).alias("error_minutes"),
            F.sum(F.when(is_breach, F.col("error_count"))).alias("error_count"),
        )
        .filter(F.col("error_minutes") > 0)
        .drop("incident")
    )


def measure_lateness(
    log: DataFrame, waits: Sequence[int], period: str = ALARM_PERIOD
) -> DataFrame:
    """Count what each stage's alarm misses if evaluated ``waits`` seconds after a period ends."""
    delay = F.col("arrived_at") - F.col("period_end")
    limits = {wait: F.make_dt_interval(secs=F.lit(wait)) for wait in waits}
    error = F.col("is_error")
    period_stats = (
        distinct_lines(log, "stage", "ts", "arrived_at", is_error().alias("is_error"))
        .withColumn("period_end", F.window("ts", period)["end"])
        .groupBy("stage", "period_end")
        .agg(
            F.count("*").alias("lines"),
            F.min(F.when(error, delay)).alias("first_error_delay"),
            *[
                F.count_if(delay > limits[wait]).alias(f"lines_{wait}")
                for wait in waits
            ],
            *[
                F.count_if(error & (delay > limits[wait])).alias(f"errors_{wait}")
                for wait in waits
            ],
        )
    )
    outcomes = [
        F.struct(
            F.lit(wait).alias("wait_seconds"),
            F.sum("lines").alias("line_count"),
            F.sum(f"lines_{wait}").alias("late_lines"),
            F.sum(f"errors_{wait}").alias("late_errors"),
            F.count_if(F.col("first_error_delay") > limits[wait]).alias(
                "missed_periods"
            ),
        )
        for wait in waits
    ]
    by_stage = period_stats.groupBy("stage").agg(F.array(*outcomes).alias("outcomes"))
    return by_stage.select("stage", F.inline("outcomes"))
