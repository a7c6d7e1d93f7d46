"""The extract, transform and load stages of a warehouse refresh.

Each stage writes its output, then records its run, then archives its input. All state is stored in
the lake, so any process can resume an interrupted refresh. A stage has pending work exactly when
the latest upstream batch differs from the one it last consumed.
"""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame

from starforge.operators.frames import repartition_if_needed
from starforge.plans.lake import Lake, create_next_run
from starforge.plans.ledger import EXTRACT, LOAD, STAGES, TRANSFORM, Run
from starforge.schemas import SOURCE_TABLES, InputError
from starforge.session import run_in_parallel
from starforge.sources.tables import Source
from starforge.sources.warehouse import Warehouse
from starforge.star.calendar import CALENDAR_TABLE, dim_date
from starforge.star.fact import FACT, FACT_DATE_COLUMNS
from starforge.star.model import DIMENSIONS, STAR_TABLES, build_star_tables


def extract(source: Source, lake: Lake) -> Run:
    """Snapshot every table in the source catalog as CSV, lowercasing table and column names."""
    with lake.log.call(EXTRACT) as log_row_counts:
        run = create_next_run(lake.ledger.latest_runs()[EXTRACT])
        with source.frozen() as snapshot:
            table_names = snapshot.list_tables()
            if not table_names:
                raise InputError(EXTRACT, "the source has no table to publish")

            def copy_table(table: str) -> int:
                df = repartition_if_needed(snapshot.read(table))
                return lake.write(
                    run, table.lower(), df.toDF(*map(str.lower, df.columns))
                )

            results = run_in_parallel(lake.spark, copy_table, table_names)
        row_counts = {table.lower(): count for table, count in results.items()}
        lake.ledger.record(run, row_counts)
        log_row_counts(row_counts)
    return run


def publish_star(
    source_tables: Mapping[str, DataFrame], lake: Lake, run: Run
) -> dict[str, int]:
    """Publish the star schema built from the seven source tables as ``run``; return row counts."""
    star_tables = build_star_tables(source_tables)

    def write_table(table: str) -> dict[str, int]:
        counts = {table: lake.write(run, table, star_tables[table])}
        if table == FACT:
            # Reading four Parquet date columns is much cheaper than rescanning the orders.
            dates_df = dim_date(
                lake.read(run, FACT, star_tables[FACT].schema), FACT_DATE_COLUMNS
            )
            counts[CALENDAR_TABLE] = lake.write(run, CALENDAR_TABLE, dates_df)
        return counts

    results = run_in_parallel(
        lake.spark,
        write_table,
        [table for table in star_tables if table != CALENDAR_TABLE],
    )
    row_counts = {
        name: count for counts in results.values() for name, count in counts.items()
    }
    lake.ledger.record(run, row_counts)
    return row_counts


def transform(lake: Lake) -> Run | None:
    """Build the star schema from the latest snapshot. Return ``None`` if already processed."""
    with lake.log.call(TRANSFORM) as log_row_counts:
        latest_runs = lake.ledger.latest_runs()
        extract_run, run = latest_runs[EXTRACT], None
        if extract_run.delivered is None:
            raise InputError(TRANSFORM, "no snapshot has been extracted")
        if extract_run.delivered != latest_runs[TRANSFORM].consumed:
            run = create_next_run(
                latest_runs[TRANSFORM], consumed=extract_run.delivered
            )
            source_tables = run_in_parallel(
                lake.spark,
                lambda t: lake.read(extract_run, t, SOURCE_TABLES[t]),
                SOURCE_TABLES,
            )
            log_row_counts(publish_star(source_tables, lake, run))
        lake.archive(extract_run)
    return run


def load_warehouse_tables(
    warehouse: Warehouse, tables: Mapping[str, DataFrame]
) -> dict[str, int]:
    """Overwrite the given warehouse tables, dimensions first, and return their row counts."""
    dimensions = {table: tables[table] for table in DIMENSIONS if table in tables}
    other_tables = {
        table: df for table, df in tables.items() if table not in dimensions
    }
    return warehouse.replace_all(dimensions, other_tables)


def load(lake: Lake, warehouse: Warehouse) -> Run | None:
    """Overwrite the warehouse with the latest star schema. Return ``None`` if already loaded."""
    with lake.log.call(LOAD) as log_row_counts:
        latest_runs = lake.ledger.latest_runs()
        transform_run, run = latest_runs[TRANSFORM], None
        if transform_run.delivered is None:
            raise InputError(LOAD, "no star has been published")
        if transform_run.delivered != latest_runs[LOAD].consumed:
            run = Run(
                LOAD, latest_runs[LOAD].run_id + 1, consumed=transform_run.delivered
            )
            row_counts = load_warehouse_tables(
                warehouse, lake.read_all(transform_run, STAR_TABLES)
            )
            lake.ledger.record(run, row_counts)
            log_row_counts(row_counts)
        lake.archive(transform_run)
    return run


def refresh(
    source: Source | None,
    lake: Lake,
    warehouse: Warehouse | None,
    stages: Collection[str] = STAGES,
) -> list[Run]:
    """Run the chosen stages in order and return the new runs. A failure stops the later stages."""
    steps = {
        EXTRACT: lambda: extract(source, lake),
        TRANSFORM: lambda: transform(lake),
        LOAD: lambda: load(lake, warehouse),
    }
    if unknown := set(stages) - set(steps):
        raise ValueError(f"unknown stages: {sorted(unknown)}")
    runs = [step() for stage, step in steps.items() if stage in stages]
    return [run for run in runs if run]


def resume(lake: Lake, warehouse: Warehouse, source: Source | None = None) -> list[Run]:
    """Run only the stages that an earlier refresh left unfinished.

    A new snapshot is taken only if the last extract was interrupted and ``source`` is given.
    """
    latest_runs = lake.ledger.latest_runs()
    if source and lake.has_attempt_after(latest_runs[EXTRACT]):
        return refresh(source, lake, warehouse)
    for index, stage in enumerate(STAGES[1:], 1):
        upstream_run = latest_runs[STAGES[index - 1]]
        if upstream_run.delivered not in (
            None,
            latest_runs[stage].consumed,
        ) or lake.is_waiting(upstream_run):
            return refresh(None, lake, warehouse, STAGES[index:])
    return []
