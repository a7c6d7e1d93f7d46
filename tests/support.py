"""Helpers for building test DataFrames and comparing results."""

from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from starforge.operators.frames import create_small_dataframe
from starforge.schemas import SALES_ORDER, SOURCE_TABLES

_WHOLE = LongType()
_TEXT = StringType()
_MOMENT = TimestampNTZType()


def _build_struct_fields(**columns):
    return [StructField(name, data_type) for name, data_type in columns.items()]


SCHEMAS = {
    **SOURCE_TABLES,
    "counterparty": StructType(
        [
            *SOURCE_TABLES["counterparty"],
            *_build_struct_fields(commercial_contact=_TEXT, delivery_contact=_TEXT),
        ]
    ),
    "order_snapshot": StructType(
        _build_struct_fields(run_id=_WHOLE, **dict.fromkeys(SALES_ORDER.names, _TEXT))
    ),
    "order_change": StructType(
        [
            *_build_struct_fields(change_id=_WHOLE, arrived_at=_MOMENT, op=_TEXT),
            *SALES_ORDER,
        ]
    ),
    "landed_file": StructType(
        _build_struct_fields(
            file_id=_WHOLE, path=_TEXT, landed_at=_MOMENT, content=BinaryType()
        )
    ),
    "job_log": StructType(
        _build_struct_fields(log_id=_WHOLE, ts=_MOMENT, arrived_at=_MOMENT)
        + _build_struct_fields(stage=_TEXT, request_id=_TEXT, message=_TEXT)
    ),
    "run_history": StructType(
        _build_struct_fields(
            stage=_TEXT,
            run_id=_WHOLE,
            table_name=_TEXT,
            row_count=_WHOLE,
            finished_at=_MOMENT,
        )
    ),
}

BASE_TIMESTAMP = datetime(2025, 1, 1)


def order(**overrides):
    """Return a default sales order record with the given overrides."""
    return {
        **dict.fromkeys(SALES_ORDER.names, 1),
        "created_at": datetime(2024, 3, 5, 9, 15, 2, 250000),
        "last_updated": datetime(2024, 3, 6, 10),
        "unit_price": Decimal("2.50"),
        "agreed_delivery_date": date(2024, 3, 12),
        "agreed_payment_date": date(2024, 3, 8),
        **overrides,
    }


def make_raw_order(run_id, **overrides):
    """Return a default snapshot record with the given string overrides."""
    return {
        "run_id": run_id,
        **{name: str(value) for name, value in order().items()},
        **overrides,
    }


def change(change_id, op, sales_order_id, **overrides):
    """Return a CDC record. For a delete, the order ID is the only order column set."""
    values = {} if op == "D" else order(**overrides)
    cdc_metadata = {"change_id": change_id, "arrived_at": BASE_TIMESTAMP, "op": op}
    return {**values, **cdc_metadata, "sales_order_id": sales_order_id}


def make_landed_file(file_id, path, content, landed_at=BASE_TIMESTAMP):
    return {
        "file_id": file_id,
        "path": path,
        "landed_at": landed_at,
        "content": content,
    }


def create_table_df(spark, table, records):
    """Create a DataFrame from ``records`` with the schema of ``table``; missing values are null."""
    column_names = SCHEMAS[table].names
    return create_small_dataframe(
        spark, [[r.get(name) for name in column_names] for r in records], SCHEMAS[table]
    )


def with_failing_column(df):
    """Replace the last column of ``df`` with an expression that raises when evaluated."""
    last_field = df.schema[-1]
    return df.withColumn(
        last_field.name, F.raise_error(F.lit("made to fail")).cast(last_field.dataType)
    )


def to_row_multiset(table):
    """Return the rows of a DataFrame or Arrow table as a multiset, ignoring row order."""
    columns = (table.toArrow() if hasattr(table, "toArrow") else table).columns
    return Counter(
        tuple(
            float(f"{value:.10g}") if isinstance(value, float) else value
            for value in row
        )
        for row in zip(*(column.to_pylist() for column in columns))
    )


def read_records(data_dir, table):
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def run_sql(data_dir, statement):
    """Run a DuckDB statement over the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(statement).to_arrow_table()


def assert_same_table(actual, expected):
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert to_row_multiset(actual) == to_row_multiset(expected)


def get_executed_plan(df):
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def edit_distance(one, other):
    costs = list(range(len(other) + 1))
    for row, char in enumerate(one, 1):
        previous_costs, costs = costs, [row]
        for column, other_char in enumerate(other):
            substitution_cost = previous_costs[column] + (char != other_char)
            costs.append(
                min(
                    substitution_cost, previous_costs[column + 1] + 1, costs[column] + 1
                )
            )
    return costs[-1]
