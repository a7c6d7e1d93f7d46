"""Streaming jobs that monitor the job log.

Both jobs store their state in time-partitioned tables. A batch reads and rewrites only the
partitions its log lines belong to, so its cost doesn't grow with the history. Replaying a batch is
idempotent because its lines are already stored.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starforge.functions.predicates import all_not_null
from starforge.monitoring.alarms import find_breaching_periods
from starforge.monitoring.calls import CALL_KEY, call_marks, call_outcomes
from starforge.monitoring.lines import ALARM_PERIOD, ALARM_THRESHOLD, is_error
from starforge.operators.frames import union_all
from starforge.operators.joins import lookup
from starforge.plans.ledger import EXTRACT
from starforge.session import truncate_lineage
from starforge.sources.merge import insert_missing_rows, date_partition_name
from starforge.sources.store import TableStore
from starforge.streaming.runtime import start_foreach_batch

ALERTS = "alerts"
OUTCOMES = "call_outcomes"
HOUR = "first_seen_hour"

_ERRORS = "counted_errors"
_CALL_EVENTS = "call_marks"


def start_error_alarm(
    log: DataFrame,
    store: TableStore,
    stage: str = EXTRACT,
    period: str = ALARM_PERIOD,
    threshold: int = ALARM_THRESHOLD,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain one alert per breaching period, written immediately and updated by late log lines.

    Error IDs are deduplicated within the date partition of their period, which all duplicates share.
    """

    def update_alerts(batch: DataFrame, _: int) -> None:
        with store.update() as draft:
            merged_errors = insert_missing_rows(
                draft,
                _ERRORS,
                truncate_lineage(batch),
                date_partition_name(F.to_date("ts")),
            )
            alerts = find_breaching_periods(merged_errors, period, threshold)
            draft.replace_parts(
                ALERTS, alerts, date_partition_name(F.to_date("period_start"))
            )

    errors = log.filter((F.col("stage") == stage) & is_error())
    windowed_errors = errors.select(
        "log_id", F.window("ts", period)["start"].alias("ts")
    )
    return start_foreach_batch(
        windowed_errors, update_alerts, store.root.path, interval
    )


def _get_first_seen_hours(log: DataFrame) -> DataFrame:
    """Return the hour of each call's earliest log line in the first batch containing that call."""
    hour = F.replace(
        F.substring(F.col("ts").cast("string"), 1, 13), F.lit(" "), F.lit("T")
    )
    # In a streaming query, current_timestamp() is the batch timestamp, even on replay.
    seen_at = F.struct(
        F.current_timestamp().alias("batch"), date_partition_name(hour).alias("hour")
    )
    call_lines = log.filter(all_not_null(*CALL_KEY)).select(
        *CALL_KEY, seen_at.alias("seen")
    )
    return call_lines.groupBy(*CALL_KEY).agg(F.min("seen")["hour"].alias(HOUR))


def start_call_outcomes(
    log: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Maintain one outcome per worker call, including open calls.

    A late start line can change which end line applies, so all call events are retained,
    partitioned by the hour the call was first seen. Spark's state store holds only that hour, which
    each batch uses to locate the partitions of its calls.
    """
    events = call_marks(log)

    def update_outcomes(batch: DataFrame, _: int) -> None:
        batch = truncate_lineage(batch)
        hours = batch.filter(all_not_null(HOUR)).select(*CALL_KEY, HOUR)
        events_with_hour = lookup(
            batch.filter(F.isnull(HOUR)).select(*events.columns),
            hours,
            CALL_KEY,
            "inner",
        )
        with store.update() as draft:
            merged_events = insert_missing_rows(
                draft, _CALL_EVENTS, events_with_hour, F.col(HOUR)
            )
            outcomes = call_outcomes(merged_events, keep=[HOUR])
            draft.replace_parts(OUTCOMES, outcomes, F.col(HOUR), gather=True)

    combined_stream = union_all([events, _get_first_seen_hours(log)])
    return start_foreach_batch(
        combined_stream, update_outcomes, store.root.path, interval, mode="update"
    )
