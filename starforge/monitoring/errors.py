"""Extract, count and classify logged errors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.monitoring.lines import distinct_lines, is_error
from starforge.operators.joins import semi_join
from starforge.operators.ordered import with_previous

# SQLSTATE codes by cause: invalid password or database name, and undefined column or table.
CONNECTION_SQLSTATES = ("28P01", "3D000")
QUERY_SQLSTATES = ("42703", "42P01")

_LINE_COLUMNS = ("ts", "stage", "request_id", "message")


def error_lines(log: DataFrame) -> DataFrame:
    """Return the deduplicated error lines."""
    return distinct_lines(log.filter(is_error()), *_LINE_COLUMNS)


def get_errors_with_context(log: DataFrame) -> DataFrame:
    """Return each error with ``previous_message``, the preceding log line from the same call.

    Only lines from calls that logged an error are sorted.
    """
    call_key = ["stage", "request_id"]
    failed_calls = log.filter(is_error()).select(*call_key).distinct()
    call_lines = distinct_lines(semi_join(log, failed_calls), *_LINE_COLUMNS)
    lagged = with_previous(
        call_lines, call_key, ["ts", "log_id"], "message", "previous_message"
    )
    errors_without_call = error_lines(log.filter(F.col("request_id").isNull()))
    return lagged.filter(is_error()).unionByName(
        errors_without_call, allowMissingColumns=True
    )


def error_causes(log: DataFrame) -> DataFrame:
    """Aggregate errors by day, stage, the first SQLSTATE code in the message and its cause."""
    sqlstate = F.regexp_substr("message", F.lit("(?<=sqlstate=)[0-9A-Z]{5}")).alias(
        "sqlstate"
    )
    cause = (
        F.when(F.col("sqlstate").isin(*CONNECTION_SQLSTATES), "connection")
        .when(F.col("sqlstate").isin(*QUERY_SQLSTATES), "query")
        .otherwise("other")
    )
    return (
        distinct_lines(log.filter(is_error()), "ts", "stage", "request_id", sqlstate)
        .groupBy(
            F.to_date("ts").alias("log_date"), "stage", "sqlstate", cause.alias("cause")
        )
        .agg(
            F.count("*").alias("error_count"),
            F.count_distinct("request_id").alias("request_count"),
            F.min("ts").alias("first_at"),
            F.max("ts").alias("last_at"),
        )
    )
