"""Tests for job log monitoring. The log lines are synthetic."""

import re
from datetime import timedelta

from starforge.monitoring import alarms, calls, queries
from starforge.monitoring.templates import log_templates
from tests.support import BASE_TIMESTAMP, to_row_multiset, create_table_df, read_records


def timestamp_at_minute(minute):
    return BASE_TIMESTAMP + timedelta(minutes=minute)


def create_job_log_df(spark, lines):
    rows = [
        {
            "log_id": log_id,
            "stage": "extract",
            "ts": timestamp_at_minute(minute),
            "message": message,
        }
        for log_id, (minute, message) in enumerate(lines)
    ]
    return create_table_df(spark, "job_log", rows + rows[:3])


def test_minute_without_logs_does_not_clear_alarm(spark):
    lines = [
        (0, "ERROR"),
        (0.99, "ERROR ERROR"),
        (5, "ERROR"),
        (6, "error"),
        (7, None),
        (9, "ERROR"),
    ]
    assert sorted(
        to_row_multiset(
            alarms.detect_incidents(
                alarms.error_counts(create_job_log_df(spark, lines))
            )
        )
    ) == [
        ("extract", timestamp_at_minute(0), timestamp_at_minute(6), 2, 3),
        ("extract", timestamp_at_minute(9), None, 1, 1),
    ]


def test_templates_mask_parameters_and_flag_only_new_error_types(spark):
    tables = ["staff", "design", "address", "sales_order"]
    last_day_minute = 5000
    lines = [
        (n, f"[INFO] read table={table} rows={n}") for n, table in enumerate(tables)
    ]
    lines += [
        (n, f"[ERROR] no {table}, sqlstate=42P01") for n, table in enumerate(tables)
    ]
    lines += [(n, "[ERROR] crash" + "\n  at line 7" * n) for n in (1, 300)]
    lines += [
        (last_day_minute, "[ERROR] no currency, sqlstate=42P01\n  at line 9"),
        (last_day_minute, "[ERROR] no staff, sqlstate=28P01"),
        (last_day_minute, "[ERROR] disk sda2 is full"),
        (last_day_minute, "[INFO] something new"),
        (last_day_minute, None),
        (last_day_minute, ""),
    ]
    templates_df = log_templates(create_job_log_df(spark, lines)).select(
        "template", "line_count", "is_new_error"
    )
    assert set(to_row_multiset(templates_df)) == {
        ("[INFO] read table=<*> rows=<*>", 4, False),
        ("[ERROR] no <*>, sqlstate=42P01", 5, False),
        ("[ERROR] crash", 2, False),
        ("  at line <*>", 3, False),
        ("[ERROR] no staff, sqlstate=28P01", 1, True),
        ("[ERROR] disk <*> is full", 1, True),
        ("[INFO] something new", 1, False),
    }


def test_small_template_set_covers_all_log_lines(spark, data_dir):
    messages = [
        row["message"] for row in read_records(data_dir, "job_log") if row["message"]
    ]
    templates = [
        row.template for row in queries.log_templates(spark, data_dir).collect()
    ]
    combined_pattern = "|".join(
        r"\w+".join(map(re.escape, template.split("<*>"))) for template in templates
    )
    assert all(
        re.fullmatch(combined_pattern, line)
        for message in messages
        for line in message.splitlines()
    )
    assert len(templates) < len(messages) / 8


def test_duration_stats_include_calls_exceeding_timeout(spark):
    event_minutes_by_request = {
        "quick": (0, 1),
        "slow": (0, 40),
        "open": (5,),
        "ends early": (9, 2),
    }
    lines = [
        {
            "stage": "load",
            "request_id": request_id,
            "ts": timestamp_at_minute(minute),
            "message": message,
        }
        for request_id, event_minutes in event_minutes_by_request.items()
        for minute, message in zip(event_minutes, ["START", "END"])
    ]
    (daily_stats,) = calls.call_durations(
        calls.call_marks(create_table_df(spark, "job_log", lines))
    ).collect()
    assert (daily_stats.started, daily_stats.finished, daily_stats.over_timeout) == (
        4,
        2,
        1,
    )
    assert (
        daily_stats.p50_seconds,
        daily_stats.p95_seconds,
        daily_stats.max_seconds,
    ) == (60, 2400, 2400)
