"""The refresh job log, stored as a table for the monitoring and alerting jobs."""

import logging
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.sources.jdbc import sqlstate
from starforge.sources.journal import Journal, utc_now

LINE_COLUMNS = (
    "log_id bigint, ts timestamp_ntz, arrived_at timestamp_ntz, stage string, request_id string, "
    "message string"
)

logger = logging.getLogger(__name__)


def logged_rows(*tables: str) -> Column:
    """Parse the row count from a log line reporting a write to one of ``tables``; otherwise null."""
    pattern = rf"\A\[INFO\] wrote (\d+) rows to (?:{'|'.join(tables)})\z"
    return F.regexp_extract("message", pattern, 1).try_cast("long")


class JobLog:
    """A directory of log lines that supports concurrent writers."""

    def __init__(self, spark: SparkSession, path: str):
        self._journal = Journal(spark, path, LINE_COLUMNS)

    def lines(self) -> DataFrame:
        """Read all existing log lines."""
        return self._journal.rows()

    def stream(self) -> DataFrame:
        """Read existing and new log lines as a stream."""
        return self._journal.stream()

    @contextmanager
    def call(self, stage: str) -> Iterator[Callable[[Mapping[str, int]], None]]:
        """Log the start, any failure and the end of the ``with`` block, under one request id.

        Yields a callback for logging the number of rows written to each table. The start line is
        persisted immediately, so an invocation whose process is killed shows as unfinished.
        """
        request_id = str(uuid.uuid4())

        def write_log(*messages: str, level: int = logging.INFO) -> None:
            lines = []
            for message in messages:
                logger.log(level, "%s", message)
                now = utc_now()
                lines.append(
                    (uuid.uuid4().int >> 65, now, now, stage, request_id, message)
                )
            self._journal.add(lines)

        def log_row_counts(row_counts: Mapping[str, int]) -> None:
            write_log(
                *(
                    f"[INFO] wrote {count} rows to {table}"
                    for table, count in row_counts.items()
                )
            )

        write_log(f"START {stage}")
        try:
            yield log_row_counts
        except Exception as error:
            code = sqlstate(error)
            cause = f", sqlstate={code}: {error}" if code else f": {error}"
            write_log(f"ERROR: {stage} failed{cause}", level=logging.ERROR)
            raise
        finally:
            write_log(f"END {stage}")
