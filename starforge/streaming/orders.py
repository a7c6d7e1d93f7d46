"""Streaming jobs for the order change feed, which has late, duplicate and out-of-order events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starforge.functions.predicates import all_not_null
from starforge.history.changes import MonthlyFact, is_delete
from starforge.history.daily_revenue import DailyRevenue
from starforge.operators.joins import lookup
from starforge.schemas import ORDER_ID
from starforge.session import truncate_lineage, run_in_parallel
from starforge.sources.store import Draft, TableStore
from starforge.star import labels
from starforge.streaming.runtime import start_deduplicated_append, start_foreach_batch

READY, HELD = "ready", "held"


def start_fact_upsert(
    changes: DataFrame,
    fact: MonthlyFact,
    interval: str | None = None,
    merge_every: int = 96,
) -> StreamingQuery:
    """Upsert each batch of ``changes`` into a seeded ``fact``, keeping the whole table current.

    A batch normally rewrites only the pending changes. The affected monthly partitions are
    rewritten every ``merge_every`` batches, which by default is daily at 15-minute intervals.
    """

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        if (batch_id + 1) % merge_every:
            fact.record(batch)
        else:
            fact.merge(batch)

    return start_foreach_batch(changes, upsert_batch, fact.store.root.path, interval)


def start_daily_revenue(
    changes: DataFrame, revenue: DailyRevenue, interval: str | None = None
) -> StreamingQuery:
    """Merge each batch of ``changes`` into the seeded daily revenue totals."""
    root = revenue.store.root.path
    return start_foreach_batch(
        changes, lambda batch, _: revenue.merge(batch), root, interval
    )


def start_order_enrichment(
    changes: DataFrame,
    store: TableStore,
    counterparty: DataFrame,
    design: DataFrame,
    currency: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Enrich inserts and updates and append them to ``ready``, or ``held`` if a key is unmatched."""
    lookup_tables = (
        labels.buyer_names(counterparty),
        labels.design_names(design),
        labels.currency_codes(currency),
    )
    join_keys, label_columns = zip(*(table.columns for table in lookup_tables))

    def enrich_batch(batch: DataFrame, draft: Draft) -> None:
        for table, key in zip(lookup_tables, join_keys):
            batch = lookup(batch, table.withColumn(f"found_{key}", F.lit(True)), key)
        status = F.when(
            all_not_null(*[f"found_{key}" for key in join_keys]), READY
        ).otherwise(HELD)
        enriched = truncate_lineage(
            batch.select("change_id", ORDER_ID, *label_columns, status.alias("status"))
        )
        run_in_parallel(
            store.spark,
            lambda table: draft.append(
                table, enriched.filter(F.col("status") == table)
            ),
            (READY, HELD),
        )

    upserts = changes.filter(~is_delete()).select("change_id", ORDER_ID, *join_keys)
    return start_deduplicated_append(
        upserts, "change_id", enrich_batch, store, [READY, HELD], interval
    )
