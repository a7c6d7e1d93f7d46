"""The five dimensions built from source tables.

They mirror the source: values are unchanged, and duplicate rows and null ids are preserved. The
two joins fan out on duplicate keys, and drop unmatched rows unless ``how`` is 'left';
``quality.keys`` reports both cases.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions.text import replace_in_order
from starforge.operators.frames import sort_with_tiebreaker
from starforge.schemas import ADDRESS, SOURCE_TABLES, require_columns

# Display names for currency codes, applied as substring replacements in this order.
CURRENCY_NAMES = {"GBP": "Pounds", "USD": "Dollars", "EUR": "Euros"}

# Source-to-warehouse column mapping for dim_counterparty, in warehouse order.
COUNTERPARTY_COLUMNS = {
    "counterparty_id": "counterparty_id",
    "counterparty_legal_name": "counterparty_legal_name",
    "address_line_1": "counterparty_legal_address_line_1",
    "address_line_2": "counterparty_legal_address_line_2",
    "district": "counterparty_legal_district",
    "city": "counterparty_legal_city",
    "postal_code": "counterparty_legal_postal_code",
    "country": "counterparty_legal_country",
    "phone": "counterparty_legal_phone_number",
}

# The columns of dim_staff, in warehouse order.
STAFF_COLUMNS = (
    "staff_id",
    "first_name",
    "last_name",
    "department_name",
    "location",
    "email_address",
)


def join_staff_departments(
    staff: DataFrame, department: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join staff to departments on ``department_id``."""
    for df in (staff, department):
        require_columns(df, "dim_staff", ["department_id"])
    return staff.join(department, "department_id", how)


def join_counterparty_addresses(
    counterparty: DataFrame, address: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join counterparties to their legal addresses."""
    require_columns(counterparty, "dim_counterparty", ["legal_address_id"])
    require_columns(address, "dim_counterparty", ["address_id"])
    is_legal_address = counterparty["legal_address_id"] == address["address_id"]
    return counterparty.join(address, is_legal_address, how)


def dim_counterparty(
    counterparty: DataFrame, address: DataFrame, how: str = "inner"
) -> DataFrame:
    """Build the counterparty dimension with legal addresses, sorted by ``counterparty_id``."""
    joined_df = join_counterparty_addresses(counterparty, address, how)
    require_columns(joined_df, "dim_counterparty", COUNTERPARTY_COLUMNS)
    renamed_df = joined_df.select(*COUNTERPARTY_COLUMNS).withColumnsRenamed(
        COUNTERPARTY_COLUMNS
    )
    return sort_with_tiebreaker(renamed_df, "counterparty_id")


def dim_staff(staff: DataFrame, department: DataFrame, how: str = "inner") -> DataFrame:
    """Build the staff dimension with department name and location, sorted by ``staff_id``."""
    joined_df = join_staff_departments(staff, department, how)
    require_columns(joined_df, "dim_staff", STAFF_COLUMNS)
    return sort_with_tiebreaker(joined_df.select(*STAFF_COLUMNS), "staff_id")


def dim_currency(
    currency: DataFrame, names: Mapping[str, str] = CURRENCY_NAMES
) -> DataFrame:
    """Build the currency dimension with display names, falling back to the code if unmapped."""
    columns = SOURCE_TABLES["currency"].names
    display_name = replace_in_order(F.col("currency_code"), names).alias(
        "currency_name"
    )
    return require_columns(currency, "dim_currency", columns).select(
        *columns, display_name
    )


def dim_design(design: DataFrame) -> DataFrame:
    """Build the design dimension with each design's name and file."""
    columns = SOURCE_TABLES["design"].names
    return require_columns(design, "dim_design", columns).select(*columns)


def dim_location(address: DataFrame) -> DataFrame:
    """Build the location dimension, keyed by ``location_id``, including unreferenced addresses."""
    locations_df = require_columns(address, "dim_location", ADDRESS.names).select(
        *ADDRESS.names
    )
    return locations_df.withColumnRenamed("address_id", "location_id")
