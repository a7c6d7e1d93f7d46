"""Refresh health metrics derived from the run ledger."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions.dates import whole_seconds_between
from starforge.functions.predicates import all_not_null
from starforge.operators.asof import with_next_event
from starforge.plans.ledger import EXTRACT, LOAD, TRANSFORM
from starforge.session import truncate_lineage

# The refresh is scheduled every 15 minutes.
SCHEDULE_SECONDS = 900


def compute_freshness(
    ledger: DataFrame, limit_seconds: int = SCHEDULE_SECONDS
) -> DataFrame:
    """Compute each extract's latency to the warehouse and flag those loaded late or not at all.

    Run IDs are independent per stage, so runs are linked with as-of joins: each extract to the
    first transform ending at or after it, and that transform likewise to the first load.
    """
    finished = ledger.filter(all_not_null("finished_at")).groupBy("stage", "run_id")
    runs = truncate_lineage(finished.agg(F.max("finished_at").alias("ended_at")))

    def get_runs(stage: str) -> DataFrame:
        return runs.filter(F.col("stage") == stage).select("ended_at", "run_id")

    transforms = with_next_event(
        get_runs(TRANSFORM), "ended_at", get_runs(LOAD), "load"
    )
    extracts = with_next_event(get_runs(EXTRACT), "ended_at", transforms, "transform")
    lag = whole_seconds_between(F.col("ended_at"), F.col("transform.load.ended_at"))
    return extracts.select(
        F.col("run_id").alias("extract_run_id"),
        F.col("ended_at").alias("extracted_at"),
        F.col("transform.run_id").alias("transform_run_id"),
        F.col("transform.load.run_id").alias("load_run_id"),
        lag.alias("lag_seconds"),
        F.coalesce(lag > limit_seconds, F.lit(True)).alias("is_late"),
    )
