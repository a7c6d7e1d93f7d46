"""Reports on the job log and run history in a directory of ``<table>.parquet`` files."""

from pyspark.sql import DataFrame, SparkSession

from starforge.monitoring import alarms, calls, errors, runs, templates
from starforge.sources.tables import read_table

# Candidate alarm grace periods for late-arriving log lines, in seconds.
CANDIDATE_WAITS = (0, 60, 300, 900, 3600)


def _read_job_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "job_log")


def error_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log lines classified as errors."""
    return errors.error_lines(_read_job_log(spark, data_dir))


def error_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged error with the preceding line from the same worker call."""
    return errors.get_errors_with_context(_read_job_log(spark, data_dir))


def error_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count log lines and errors per stage and 60-second period."""
    return alarms.error_counts(_read_job_log(spark, data_dir))


def alarm_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each stage's alarm was raised and cleared."""
    return alarms.detect_incidents(error_counts(spark, data_dir))


def error_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily errors by SQLSTATE code, classified as connection, query or other failures."""
    return errors.error_causes(_read_job_log(spark, data_dir))


def log_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late lines and errors the alarm would miss with each candidate grace period."""
    return alarms.measure_lateness(_read_job_log(spark, data_dir), CANDIDATE_WAITS)


def log_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract log templates and flag errors first seen in the last day of the log."""
    return templates.log_templates(_read_job_log(spark, data_dir))


def call_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report worker call durations per stage and day, as an early warning of timeouts."""
    return calls.call_durations(calls.call_marks(_read_job_log(spark, data_dir)))


def warehouse_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report extract-to-warehouse latency per extract run against the 15-minute schedule."""
    return runs.compute_freshness(read_table(spark, data_dir, "run_history"))
