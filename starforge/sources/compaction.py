"""Small-file compaction for tables with frequent appends.

Parts are grouped by the name prefix before the first slash: a month's part is grouped with its
``<month>/<anything>`` appends, and all unnamed appends form one group. Rows never move between
groups. The new files are published atomically, so an interrupted run leaves the table unchanged.
"""

import math
import uuid
from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.operators.frames import create_small_dataframe
from starforge.session import run_in_parallel
from starforge.sources.store import TableStore, Version

TARGET_FILE_BYTES = 128 << 20


def part_sizes(version: Version, table: str) -> DataFrame:
    """Return the ``group``, ``files`` count and total ``bytes`` of each ``part`` that has files."""
    spark = version.store.spark
    root = version.store.root
    parts = version.parts(table)
    prefix = root.qualified_path()
    part_paths = [
        (name, prefix + path.removeprefix(root.path)) for name, path in parts.items()
    ]
    files = spark.read.format("binaryFile").load(
        list(parts.values()), recursiveFileLookup=True
    )
    folder_stats = files.groupBy(
        F.regexp_replace("path", "/[^/]*$", "").alias("folder")
    ).agg(F.count("*").alias("files"), F.sum("length").alias("bytes"))
    return folder_stats.join(
        create_small_dataframe(spark, part_paths, "part string, folder string"),
        "folder",
    ).select(F.substring_index("part", "/", 1).alias("group"), "part", "files", "bytes")


def compact(
    store: TableStore, table: str, target_bytes: int = TARGET_FILE_BYTES
) -> list[str]:
    """Compact small files to about ``target_bytes`` each, and return the rewritten group names.

    Skips parts whose average file size is at least half the target. The output of an earlier
    compaction to the same target is also skipped until data is appended to its group.
    """
    version = store.current()
    part_paths = version.parts(table)
    compacted = version.notes.get("compacted", {}).get(table, {})
    candidates = defaultdict(list)
    has_small_files = 2 * F.col("bytes") < F.col("files") * target_bytes
    for part in part_sizes(version, table).filter(has_small_files).collect():
        candidates[part.group].append(part)

    def strip_root(path: str) -> str:
        return path.removeprefix(store.root.path)

    target_file_counts = {}
    for group, parts in candidates.items():
        target_count = math.ceil(sum(part.bytes for part in parts) / target_bytes)
        is_compacted = [
            [strip_root(part_paths[p.part]), target_bytes] for p in parts
        ] == [compacted.get(group)]
        if target_count < sum(part.files for part in parts) and not is_compacted:
            target_file_counts[group] = target_count
    if not target_file_counts:
        return []

    with store.update() as draft:

        def compact_group(group: str) -> str:
            part_names = [part.part for part in candidates[group]]
            num_files = target_file_counts[group]
            df = version.read(table, part_names)
            has_name_conflict = group in part_paths and group not in part_names
            output_name = f"{group}/{uuid.uuid4().hex}" if has_name_conflict else group
            draft.remove_parts(table, part_names)
            compacted_df = (
                df.repartition(num_files) if num_files > 1 else df.coalesce(1)
            )
            return draft.append(table, compacted_df, output_name)

        new_parts = run_in_parallel(store.spark, compact_group, target_file_counts)
        part_paths = draft.parts(table)
        compacted |= {
            group: [strip_root(part_paths[name]), target_bytes]
            for group, name in new_parts.items()
        }
        draft.notes.setdefault("compacted", {})[table] = compacted
    return sorted(new_parts)
