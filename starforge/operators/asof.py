"""A forward as-of join that needs neither a join key nor a non-equi join."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_next_event(
    df: DataFrame, time_col: str, events: DataFrame, output_col: str
) -> DataFrame:
    """Add struct ``output_col`` with the first row of ``events`` at or after ``time_col``, or null.

    The first column of ``events`` must be a non-null timestamp; the rest break ties in ascending
    order. Both inputs are unioned and partitioned by day. Rows with no same-day match fall back to
    an array of each day's first event, whose size is bounded by the number of days.
    """
    ts_col = events.columns[0]
    packed = events.select(
        F.col(ts_col).alias("_at"), F.struct(*events.columns).alias("_event")
    )
    daily_first_events = (
        packed.groupBy(F.to_date("_at"))
        .agg(F.min("_event").alias("_event"))
        .agg(F.sort_array(F.collect_list("_event")))
    )
    timestamped = df.filter(F.col(time_col).isNotNull()).withColumn(
        "_at", F.col(time_col)
    )
    day_window_desc = Window.partitionBy(F.to_date("_at")).orderBy(F.desc("_at"))
    later_day_event = F.get(
        F.filter("_openers", lambda event: event[ts_col] >= F.col("_at")), 0
    )
    matched = (
        timestamped.unionByName(packed, allowMissingColumns=True)
        .withColumn("_on_same_day", F.min("_event").over(day_window_desc))
        .filter(F.col("_event").isNull())
        .withColumn("_openers", daily_first_events.scalar())
        .select(
            *df.columns, F.coalesce("_on_same_day", later_day_event).alias(output_col)
        )
    )
    return matched.unionByName(
        df.filter(F.col(time_col).isNull()), allowMissingColumns=True
    )
