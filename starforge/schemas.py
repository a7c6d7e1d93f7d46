"""Source table schemas and input validation."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from starforge.functions.parsing import parse_or_fail

_LONG = LongType()
_STRING = StringType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


ADDRESS = _build_schema(
    address_id=_LONG,
    address_line_1=_STRING,
    address_line_2=_STRING,
    district=_STRING,
    city=_STRING,
    postal_code=_STRING,
    country=_STRING,
    phone=_STRING,
)

SALES_ORDER = _build_schema(
    sales_order_id=_LONG,
    created_at=TimestampNTZType(),
    last_updated=TimestampNTZType(),
    design_id=_LONG,
    staff_id=_LONG,
    counterparty_id=_LONG,
    units_sold=_LONG,
    unit_price=DecimalType(10, 2),
    currency_id=_LONG,
    agreed_delivery_date=DateType(),
    agreed_payment_date=DateType(),
    agreed_delivery_location_id=_LONG,
)

# Columns the star schema requires from each source table, key first. Extra columns are allowed.
SOURCE_TABLES = {
    "address": ADDRESS,
    "counterparty": _build_schema(
        counterparty_id=_LONG, counterparty_legal_name=_STRING, legal_address_id=_LONG
    ),
    "currency": _build_schema(currency_id=_LONG, currency_code=_STRING),
    "department": _build_schema(
        department_id=_LONG, department_name=_STRING, location=_STRING
    ),
    "design": _build_schema(
        design_id=_LONG, design_name=_STRING, file_location=_STRING, file_name=_STRING
    ),
    "sales_order": SALES_ORDER,
    "staff": _build_schema(
        staff_id=_LONG,
        first_name=_STRING,
        last_name=_STRING,
        department_id=_LONG,
        email_address=_STRING,
    ),
}

ORDER_ID, *ORDER_FIELDS = SALES_ORDER.names
ORDER_DATE_COLUMNS = (
    "created_at",
    "last_updated",
    "agreed_delivery_date",
    "agreed_payment_date",
)


class InputError(ValueError):
    """Invalid job input. The message starts with ``ERROR``, which the monitoring alarm matches."""

    def __init__(self, source: str, problem: str):
        super().__init__(f"ERROR: {source} - {problem}")


def column_named(name: str) -> Column:
    """Return the column with exactly this name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def require_columns(
    df: DataFrame, table: str, required_columns: Iterable[str]
) -> DataFrame:
    """Validate that each column required for ``table`` appears exactly once, and return ``df``."""
    actual_columns = df.columns
    for name in required_columns:
        if name not in actual_columns:
            raise InputError(table, f"'{name}' does not exist")
        if actual_columns.count(name) > 1:
            raise InputError(table, f"'{name}' is ambiguous")
    return df


def cast_to_schema(df: DataFrame, table: str, schema: StructType) -> DataFrame:
    """Cast columns to the types declared in ``schema``, matching by name.

    Extra columns are unchanged, and missing ones are left to ``require_columns``. An unparseable
    string fails the job with a message that includes ``table``, the column and the value.
    """
    actual_types = {field.name: field.dataType for field in df.schema}
    casts = {}
    for field in schema:
        if actual_types.get(field.name, field.dataType) == field.dataType:
            continue
        column = column_named(field.name)
        if isinstance(actual_types[field.name], StringType):
            error_context = f"{table} - '{field.name}'"
            casts[field.name] = parse_or_fail(column, field.dataType, error_context)
        else:
            casts[field.name] = column.cast(field.dataType)
    return df.withColumns(casts) if casts else df
