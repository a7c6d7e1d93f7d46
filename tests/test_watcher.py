"""Test the landing watcher on a real directory. All files, including the corrupt one, are synthetic."""

import time
from hashlib import sha256

import pytest

from starforge import cli
from starforge.landing.folders import read_objects
from starforge.landing.watcher import OUTCOMES_TABLE, REPLACED, LandingWatcher
from starforge.sources.files import Folder
from starforge.sources.store import Draft
from starforge.streaming.runtime import start_polling


@pytest.fixture
def folder(tmp_path):
    return tmp_path / "landing zone"


@pytest.fixture
def watcher(spark, folder, store):
    return LandingWatcher(Folder(spark, folder), store)


def land_files(folder, files):
    for path, content in files.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder.parent / "upload").write_bytes(content)
        (folder.parent / "upload").replace(folder / path)


def read_files(folder):
    return {
        str(p.relative_to(folder)): p.read_bytes()
        for p in folder.rglob("*")
        if p.is_file()
    }


def get_file_statuses(watcher):
    return sorted(
        map(tuple, watcher.outcomes().select("path", "version", "status").collect())
    )


def test_read_objects_includes_empty_and_hidden_files(spark, folder):
    files = {
        "empty.csv": b"",
        "_x.csv": b"1",
        **{f".{n}/a/b.gz": b"%d" % n for n in range(5)},
    }
    land_files(folder, files)
    objects_df = read_objects(spark, str(folder)).filter("year(landed_at) > 2020")
    assert dict(objects_df.select("path", "content").collect()) == files


def test_reuploaded_empty_and_hidden_files_are_processed_exactly_once(
    folder, store, watcher
):
    files_to_archive = {
        "csv_key/staff.csv": b"1",
        "csv_key/a b/_x.csv": b"",
        "parquet_key/.parquet": b"",
    }
    unmoved_files = {
        "input_csv_key/a.CSV": b"?",
        "_draft.txt": "é".encode(),
        "a/b/c/badtxt": b"\xff",
    }
    land_files(
        folder,
        {f"input_{path}": content for path, content in files_to_archive.items()}
        | unmoved_files,
    )
    watcher.poll()
    land_files(folder, {"input_csv_key/staff.csv": b"2", "_draft.txt": "é".encode()})
    for _ in range(2):
        cli.main(
            [
                "watch",
                "--folder",
                str(folder),
                "--outcomes",
                store.root.path,
                "--interval=",
            ]
        )

    assert get_file_statuses(watcher) == [
        ("_draft.txt", 1, "read"),
        ("_draft.txt", 2, "read"),
        ("a/b/c/badtxt", 1, "invalid_text"),
        ("input_csv_key/a b/_x.csv", 1, "archived"),
        ("input_csv_key/staff.csv", 1, "archived"),
        ("input_csv_key/staff.csv", 2, "archived"),
        ("input_parquet_key/.parquet", 1, "archived"),
    ]
    files_to_archive["csv_key/staff.csv"] = b"2"
    actual_files = {
        path: content
        for path, content in read_files(folder).items()
        if not path.startswith(REPLACED)
    }
    assert (
        actual_files
        == {f"processed_{path}": content for path, content in files_to_archive.items()}
        | unmoved_files
    )
    assert list(read_files(folder / REPLACED).values()) == [b"1"]


def test_recovers_from_crash_after_move_without_loss_or_duplicates(
    folder, watcher, monkeypatch
):
    original_append = Draft.append

    def append_then_fail(draft, table, rows, part=None):
        name = original_append(draft, table, rows, part)
        if table == OUTCOMES_TABLE:
            raise OSError("made to fail")
        return name

    land_files(folder, {"input_csv_key/a.csv": b"first"})
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made to fail"):
        patch.setattr(Draft, "append", append_then_fail)
        watcher.poll()
    land_files(folder, {"input_csv_key/a.csv": b"second"})
    watcher.poll()
    digests = [row.sha256 for row in watcher.outcomes().orderBy("version").collect()]
    assert digests == [sha256(content).hexdigest() for content in (b"first", b"second")]


def test_watcher_keeps_running_after_failed_move(spark, folder, store, watcher):
    def wait_for_outcomes(expected_count):
        deadline = time.monotonic() + 120
        while not (
            store.holds(OUTCOMES_TABLE)
            and len(get_file_statuses(watcher)) == expected_count
        ):
            assert query.isActive and time.monotonic() < deadline
            time.sleep(0.3)

    land_files(
        folder,
        {
            "input_csv_key/day/a.csv": b"",
            "processed_csv_key/day": b"in the folder's way",
        },
    )
    query = start_polling(spark, watcher.poll, "1 second")
    try:
        wait_for_outcomes(1)
        land_files(folder, {"later.txt": b"hello"})
        wait_for_outcomes(2)
    finally:
        query.stop()
    assert get_file_statuses(watcher) == [
        ("input_csv_key/day/a.csv", 1, "failed"),
        ("later.txt", 1, "read"),
    ]
