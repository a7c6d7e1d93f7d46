"""Mine log templates to distinguish new error types from known ones.

Tokens containing digits are masked first, reducing the log to distinct patterns (``shape``). Other
parameters, such as table names, are inferred when enough patterns differ only in that token.
Multiline messages are matched line by line, so a stack trace doesn't flag a known error as new.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.monitoring.lines import ERROR_TERM, distinct_lines
from starforge.operators.joins import lookup
from starforge.session import truncate_lineage

PARAMETER = "<*>"

# SQLSTATE codes are not masked, because a new code indicates a new error type.
_WORD_WITH_DIGIT = r"(?U)(?<!\w)(?<!sqlstate=)[^\W\d]*+\d\w*+"
_TOKEN = r"(?U)<\*>|\w++|\W"
# Excludes log levels and error codes, which contain no lowercase letters.
_MAY_BE_PARAMETER = r"\p{Ll}|<\*>"


def _mask_message_lines(message: Column) -> Column:
    """Mask tokens containing digits and return the message's distinct lines."""
    masked = F.regexp_replace(message, _WORD_WITH_DIGIT, PARAMETER)
    return F.array_distinct(F.regexp_extract_all(masked, F.lit(r"[^\r\n]+"), 0))


def _tokens() -> Column:
    return F.regexp_extract_all("shape", F.lit(_TOKEN), 0)


def _find_parameter_positions(patterns: DataFrame, min_values: int) -> DataFrame:
    """Return the ``positions`` of parameter tokens for each ``shape_id`` that has any.

    A ``shape_id`` is the XOR of a pattern's token hashes. XORing one token out gives a context hash
    shared by all patterns that differ only at that position, in O(1) regardless of message length.
    """
    token = F.col("token")
    candidates = (
        patterns.select("shape_id", F.posexplode(_tokens()).alias("position", "token"))
        .filter(token.rlike(_MAY_BE_PARAMETER) & ~token.contains(ERROR_TERM))
        .withColumn(
            "context", F.col("shape_id").bitwiseXOR(F.xxhash64(token, "position"))
        )
    )
    parameter_contexts = (
        candidates.groupBy("context").count().filter(F.col("count") >= min_values)
    )
    # Spark's size estimate ignores the rows added by exploding tokens, so prevent a broadcast join.
    parameters = lookup(
        candidates, parameter_contexts.hint("merge"), "context", "left_semi"
    )
    return parameters.groupBy("shape_id").agg(
        F.collect_set("position").alias("positions")
    )


def log_templates(
    log: DataFrame, lookback: timedelta = timedelta(days=1), min_values: int = 4
) -> DataFrame:
    """Return one row per log template with its line count and first and last seen timestamps.

    ``is_new_error`` flags error templates first seen within ``lookback`` of the end of the log.
    A token is treated as a parameter once ``min_values`` distinct values occur in its position.
    """
    token_hashes = F.transform(
        _tokens(), lambda token, position: F.xxhash64(token, position)
    )
    pattern_id = F.aggregate(
        token_hashes, F.lit(0).cast("long"), lambda acc, x: acc.bitwiseXOR(x)
    )
    patterns = truncate_lineage(
        distinct_lines(
            log, "ts", F.explode(_mask_message_lines(F.col("message"))).alias("shape")
        )
        .groupBy("shape")
        .agg(
            F.count("*").alias("lines"),
            F.min("ts").alias("first"),
            F.max("ts").alias("last"),
        )
        .withColumn("shape_id", pattern_id)
    )

    def mask_parameter(token: Column, position: Column) -> Column:
        return F.when(F.array_contains("positions", position), PARAMETER).otherwise(
            token
        )

    is_error = F.col("template").contains(ERROR_TERM)
    is_new = F.col("first_seen_at") > patterns.agg(F.max("last")).scalar() - F.lit(
        lookback
    )
    return (
        patterns.join(
            _find_parameter_positions(patterns, min_values), "shape_id", "left"
        )
        .groupBy(
            F.array_join(F.transform(_tokens(), mask_parameter), "").alias("template")
        )
        .agg(
            F.sum("lines").alias("line_count"),
            F.min("first").alias("first_seen_at"),
            F.max("last").alias("last_seen_at"),
        )
        .withColumns({"is_error": is_error, "is_new_error": is_error & is_new})
    )
