"""Selective refresh that rebuilds only the star schema tables whose source tables have changed.

Changes are detected by comparing a checksum of each source table's rows with the checksum stored in
the lake by the last load. Computing a checksum takes one scan and no shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions.text import empty_to_null
from starforge.plans.lake import Lake
from starforge.plans.ledger import LOAD, Run
from starforge.plans.refresh import load_warehouse_tables
from starforge.plans.summaries import checksum
from starforge.schemas import SOURCE_TABLES, InputError, column_named, cast_to_schema
from starforge.session import run_in_parallel
from starforge.sources.store import TableStore
from starforge.sources.tables import Source, Tables
from starforge.sources.warehouse import Warehouse
from starforge.star.model import SOURCE_DEPENDENCIES, build_star_tables


def _read_normalized_table(
    tables: Tables, source_names: dict[str, str], table: str
) -> DataFrame:
    """Read a table as a full refresh does: lowercase names, cast types, empty strings as null."""
    if table not in source_names:
        raise InputError(table, "input is missing")
    df = tables.read(source_names[table])
    df = cast_to_schema(
        df.toDF(*map(str.lower, df.columns)), table, SOURCE_TABLES[table]
    )
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    return df.withColumns(
        {name: empty_to_null(column_named(name)) for name in string_columns}
    )


def _compute_fingerprint(df: DataFrame) -> list:
    row_count, table_checksum = df.agg(F.count("*"), checksum(df)).first()
    return [sorted(df.columns), row_count, str(table_checksum)]


def refresh_changed(source: Source, lake: Lake, warehouse: Warehouse) -> list[str]:
    """Reload stale tables so that ``warehouse`` matches a full refresh, and return their names.

    Change detection ignores row order and treats empty strings as null. After any other kind of
    load, all tables are treated as changed. Use a full refresh if the database's foreign key
    constraints prevent replacing a dimension on its own.
    """
    spark = lake.spark
    state_store = TableStore(lake.spark, f"{lake.root.path}/loaded_sources")
    with lake.log.call(LOAD) as report, source.frozen() as snapshot:
        source_names = {table.lower(): table for table in snapshot.list_tables()}
        tables = run_in_parallel(
            spark,
            lambda t: _read_normalized_table(snapshot, source_names, t),
            SOURCE_TABLES,
        )
        fingerprints = run_in_parallel(
            spark, lambda table: _compute_fingerprint(tables[table]), tables
        )

        last_load = lake.ledger.latest_runs()[LOAD]
        metadata = state_store.current().notes
        loaded_fingerprints = (
            metadata["signatures"]
            if metadata.get("load_run") == last_load.run_id
            else {}
        )
        unchanged = {
            t: fp for t, fp in fingerprints.items() if loaded_fingerprints.get(t) == fp
        }
        star_tables = build_star_tables(tables)
        stale_tables = {
            t: df
            for t, df in star_tables.items()
            if not unchanged.keys() >= set(SOURCE_DEPENDENCIES[t])
        }
        if not stale_tables:
            return []

        # Invalidate the changed fingerprints first, as a crash after the load would leave them stale.
        with state_store.update() as draft:
            draft.notes["signatures"] = unchanged
        row_counts = load_warehouse_tables(warehouse, stale_tables)
        run = Run(LOAD, last_load.run_id + 1, consumed=last_load.consumed)
        lake.ledger.record(run, row_counts)
        with state_store.update() as draft:
            draft.notes.update(signatures=fingerprints, load_run=run.run_id)
        report(row_counts)
    return list(stale_tables)
