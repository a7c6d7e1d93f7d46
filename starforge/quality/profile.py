"""Exact column statistics for sizing warehouse columns and detecting nulls, blanks and skew."""

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from starforge.operators.frames import create_small_dataframe, union_all

_TYPE_CATEGORIES = (
    (IntegralType, "integer"),
    (FractionalType, "decimal"),
    (StringType, "text"),
    (DateType, "date"),
    ((TimestampType, TimestampNTZType), "timestamp"),
)


def _get_type_category(data_type: DataType) -> str:
    return next(
        (
            category
            for types, category in _TYPE_CATEGORIES
            if isinstance(data_type, types)
        ),
        "other",
    )


def _value_counts(unpivoted: DataFrame) -> DataFrame:
    """Count ``rows`` per column and value, keeping only the value's length and null/blank flags."""
    value = F.col("value")
    string_value = (
        value
        if unpivoted.schema["value"].dataType == StringType()
        else F.lit(None).cast("string")
    )
    return (
        unpivoted.groupBy("column_no", value)
        .agg(F.count("*").alias("rows"))
        .withColumns(
            {
                "is_null": value.isNull(),
                "is_blank": F.trim(string_value) == "",
                "length": F.length(string_value),
            }
        )
        .drop(value)
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row of statistics per column of each table, including empty tables.

    Columns of the same type are unpivoted together and counted per value before the shuffle. All
    statistics are derived from those counts, so heavily skewed values add no extra cost.
    """
    column_metadata = []
    unpivoted_by_type = defaultdict(list)
    for table, df in tables.items():
        fields_by_index = dict(enumerate(df.schema, len(column_metadata)))
        indices_by_type = defaultdict(list)
        for index, field in fields_by_index.items():
            data_type = field.dataType.simpleString()
            column_metadata.append(
                (
                    index,
                    table,
                    field.name,
                    data_type,
                    _get_type_category(field.dataType),
                )
            )
            indices_by_type[data_type].append(index)
        indexed_df = df.toDF(*map(str, fields_by_index))
        for data_type, indices in indices_by_type.items():
            unpivoted = indexed_df.select(
                F.posexplode(F.array(*map(str, indices))).alias("at", "value")
            )
            column_no = F.get(F.lit(indices), "at").alias("column_no")
            unpivoted_by_type[data_type].append(unpivoted.select(column_no, "value"))

    def row_count_if(condition: Column) -> Column:
        return F.when(condition, F.col("rows"))

    counts = union_all(
        _value_counts(union_all(dfs)) for dfs in unpivoted_by_type.values()
    )
    statistics = counts.groupBy("column_no").agg(
        F.sum("rows").alias("row_count"),
        F.sum(row_count_if(F.col("is_null"))).alias("null_count"),
        F.count_if(~F.col("is_null")).alias("distinct_count"),
        F.max(row_count_if(~F.col("is_null"))).alias("top_count"),
        F.sum(row_count_if(F.col("is_blank"))).alias("blank_count"),
        F.max("length").alias("max_length"),
    )
    catalog = create_small_dataframe(
        statistics.sparkSession,
        column_metadata,
        "column_no int, table_name string, column_name string, data_type string, kind string",
    )
    # Safe to broadcast: the statistics have one row per column regardless of table size.
    return (
        catalog.join(F.broadcast(statistics), "column_no", "left")
        .fillna(
            0, ["row_count", "null_count", "distinct_count", "top_count", "blank_count"]
        )
        .withColumn(
            "blank_count", F.when(F.col("kind") == "text", F.col("blank_count"))
        )
        .drop("column_no")
    )
