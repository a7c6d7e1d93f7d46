"""Token ids in raw shard files, with a minimal perfect hash index for lookup by document id.

A store is a directory with the following layout (binary files are little-endian)::

    shards/<n>.ids   raw token ids: uint16 if the vocabulary fits, otherwise uint32
    index/<n>.mph    one index partition with m keys: m pilots followed by m slots
    manifest.json    the token dtype, the number of index partitions and each shard's start offset

Documents are sorted by id across shards. A slot holds a document's shard, offset and length, and
the fingerprint of its id. The fingerprint (XXH64) is bijective on 64-bit integers, so lookups have
no false positives. Fetching a document takes three reads regardless of store size: its pilot, its
slot and its token ids.

Tasks write the files directly, so the directory must be on a file system that Arrow can also
access. Files are renamed into place only when complete, task retries are idempotent, and the
manifest is written last.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.documents import select_id_and_text, materialize
from starforge.llm.perfect_hash import (
    PILOT_TYPE,
    compute_buckets,
    find_pilots,
    compute_slots,
)
from starforge.llm.tasks import (
    Batches,
    slice_equal_runs,
    map_batches,
    map_texts,
    slice_by_size,
)
from starforge.llm.tokenization import ID_TYPE, Vocabulary
from starforge.sources.files import Folder

_SLOT_TYPE = np.dtype(
    [("fingerprint", "<i8"), ("offset", "<i8"), ("shard", "<i4"), ("length", "<i4")]
)
_ENTRY_BYTES = PILOT_TYPE.itemsize + _SLOT_TYPE.itemsize
_LOCATION_SCHEMA = "doc_id long, offset long, shard int, length int"
_MANIFEST_FILE = "manifest.json"
# Must match the seed of Spark's xxhash64.
_FINGERPRINT_SEED = 42


def _shard_file(shard: int) -> str:
    return f"shards/{shard:07d}.ids"


def _index_file(part: int) -> str:
    return f"index/{part:07d}.mph"


def _open_file(root: str, name: str) -> pa.NativeFile:
    fs, path = FileSystem.from_uri(root)
    return fs.open_input_file(f"{path}/{name}")


@contextmanager
def _create_file(root: str, name: str) -> Iterator[pa.NativeFile]:
    fs, path = FileSystem.from_uri(root)
    temp_path = f"{path}/_draft-{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path) as file:
        yield file
    if fs.get_file_info(f"{path}/{name}").is_file:
        # An earlier task attempt committed this file, and not all file systems overwrite on rename.
        fs.delete_file(temp_path)
    else:
        fs.move(temp_path, f"{path}/{name}")


def _with_index_part(df: DataFrame, num_parts: int) -> DataFrame:
    fingerprint = F.xxhash64("doc_id")
    return df.withColumns(
        {"fingerprint": fingerprint, "part": F.pmod(fingerprint, F.lit(num_parts))}
    )


@dataclass(frozen=True)
class TokenStore:
    """Reader for a completed store: ``get`` reads one document without Spark, ``fetch`` in bulk."""

    root: str
    id_type: str
    index_parts: int
    shard_starts: list[int]

    @classmethod
    def open(cls, root: str) -> "TokenStore":
        """Open the store at an absolute path or URI."""
        with _open_file(root, _MANIFEST_FILE) as file:
            return cls(root, **json.loads(file.read()))

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids, or None if it is not in the store."""
        key = int(doc_id).to_bytes(8, "little", signed=True)
        digest = xxhash.xxh64_intdigest(key, _FINGERPRINT_SEED)
        fingerprint = np.array([digest], np.uint64).view(np.int64)
        with _open_file(
            self.root, _index_file(fingerprint[0] % self.index_parts)
        ) as index_file:
            num_keys = index_file.size() // _ENTRY_BYTES
            if not num_keys:
                return None
            pilot = _read_array(
                index_file, PILOT_TYPE, compute_buckets(fingerprint, num_keys)[0]
            )
            slot_index = compute_slots(fingerprint, pilot, num_keys)[0]
            (slot,) = _read_array(
                index_file, _SLOT_TYPE, slot_index, skip=num_keys * PILOT_TYPE.itemsize
            )
        if slot["fingerprint"] != fingerprint[0]:
            return None
        with _open_file(self.root, _shard_file(slot["shard"])) as shard_file:
            return _read_array(
                shard_file, np.dtype(self.id_type), slot["offset"], slot["length"]
            )

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``start``, ``n_tokens`` and ``ids`` for each key found in the store.

        ``start`` is the document's global token offset, and ``ids`` holds little-endian 32-bit
        integers. Only keys and locations are shuffled: by index partition, then by shard.
        """
        keys = keys.select(F.col("doc_id").cast("long")).dropna()
        by_part = _with_index_part(keys, self.index_parts).hint("rebalance", "part")
        locations = map_batches(
            by_part.sortWithinPartitions("part"), self._locate, _LOCATION_SCHEMA
        )
        by_shard = locations.hint("rebalance", "shard").sortWithinPartitions(
            "shard", "offset"
        )
        return map_batches(
            by_shard, self._load, "doc_id long, start long, n_tokens long, ids binary"
        )

    def _locate(self, batches: Batches) -> Batches:
        current_part = None
        for keys in _split_batches_by(batches, "part"):
            if current_part != keys["part"][0].as_py():
                current_part = keys["part"][0].as_py()
                with _open_file(self.root, _index_file(current_part)) as index_file:
                    num_keys = index_file.size() // _ENTRY_BYTES
                    pilots = _read_array(index_file, PILOT_TYPE, 0, num_keys)
                    slots = _read_array(
                        index_file, _SLOT_TYPE, 0, num_keys, skip=pilots.nbytes
                    )
            if num_keys:
                fingerprints = keys["fingerprint"].to_numpy()
                entries = slots[
                    compute_slots(
                        fingerprints,
                        pilots[compute_buckets(fingerprints, num_keys)],
                        num_keys,
                    )
                ]
                columns = {
                    name: entries[name].copy() for name in ("offset", "shard", "length")
                }
                locations = pa.record_batch({"doc_id": keys["doc_id"], **columns})
                yield locations.filter(entries["fingerprint"] == fingerprints)

    def _load(self, batches: Batches) -> Batches:
        id_type = np.dtype(self.id_type)
        for locations in _split_batches_by(batches, "shard"):
            shard = locations["shard"][0].as_py()
            offsets, lengths = (
                locations["offset"].to_numpy(),
                locations["length"].to_numpy(),
            )
            with _open_file(self.root, _shard_file(shard)) as file:
                for chunk in slice_by_size(lengths):
                    token_arrays = (
                        _read_array(file, id_type, *extent)
                        for extent in zip(offsets[chunk], lengths[chunk])
                    )
                    yield pa.record_batch(
                        {
                            "doc_id": locations["doc_id"][chunk],
                            "start": self.shard_starts[shard] + offsets[chunk],
                            "n_tokens": lengths[chunk].astype(np.int64),
                            "ids": [
                                tokens.astype(ID_TYPE).tobytes()
                                for tokens in token_arrays
                            ],
                        }
                    )


def _read_array(
    file: pa.NativeFile, dtype: np.dtype, start: int, count: int = 1, skip: int = 0
) -> np.ndarray:
    """Read ``count`` items from index ``start`` of the array at byte offset ``skip``."""
    buffer = file.read_at(
        int(count) * dtype.itemsize, skip + int(start) * dtype.itemsize
    )
    return np.frombuffer(buffer, dtype, int(count))


def _split_batches_by(batches: Batches, column: str) -> Batches:
    for batch in batches:
        yield from (batch[run] for run in slice_equal_runs(batch[column].to_numpy()))


def _deduplicate_sorted_ids(batches: Batches) -> Batches:
    previous_id = None
    for batch in batches:
        doc_ids = batch["doc_id"].to_numpy()
        yield batch.filter(
            np.r_[doc_ids[0] != previous_id, doc_ids[1:] != doc_ids[:-1]]
        )
        previous_id = doc_ids[-1]


def _write_shards(
    docs: DataFrame, root: str, vocabulary: Vocabulary, id_type: str
) -> DataFrame:
    """Write one shard per ``doc_id`` range partition and return each document's location."""

    def write_shard(batches: Batches) -> Batches:
        first_batch = next(batches, None)
        if first_batch is None:
            return
        shard = TaskContext.get().partitionId()
        tokens_written = 0
        with _create_file(root, _shard_file(shard)) as file:
            for batch in _deduplicate_sorted_ids(chain([first_batch], batches)):
                token_ids, offsets = vocabulary.encode(batch["text"])
                file.write(token_ids.astype(id_type).tobytes())
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "offset": tokens_written + offsets[:-1],
                        "shard": np.full(len(batch), shard, np.int32),
                        "length": np.diff(offsets).astype(np.int32),
                    }
                )
                tokens_written += len(token_ids)

    partitioned_docs = (
        select_id_and_text(docs).dropna(subset="doc_id").repartitionByRange("doc_id")
    )
    sorted_docs = partitioned_docs.sortWithinPartitions("doc_id", "text")
    return materialize(
        map_texts(sorted_docs, write_shard, _LOCATION_SCHEMA), "token-places"
    )


def _write_index(locations: DataFrame, root: str, num_parts: int) -> None:
    def write_part(
        group_key: tuple[pa.Scalar, ...], part: pa.Table, entries: pa.Table
    ) -> pa.Table:
        fingerprints = entries["fingerprint"].to_numpy()
        num_keys = len(entries)
        pilots = find_pilots(fingerprints)
        slots = np.zeros(num_keys, _SLOT_TYPE)
        slot_indices = compute_slots(
            fingerprints, pilots[compute_buckets(fingerprints, num_keys)], num_keys
        )
        for name in _SLOT_TYPE.names:
            slots[name][slot_indices] = entries[name].to_numpy()
        with _create_file(root, _index_file(group_key[0].as_py())) as file:
            file.write(pilots.tobytes() + slots.tobytes())
        return part

    all_parts = locations.sparkSession.range(num_parts).toDF("part").groupBy("part")
    cogrouped = all_parts.cogroup(
        _with_index_part(locations, num_parts).groupBy("part")
    )
    cogrouped.applyInArrow(write_part, "part long").write.format("noop").mode(
        "append"
    ).save()


def write_token_store(
    docs: DataFrame,
    root: str,
    vocabulary: Vocabulary,
    keys_per_index_part: int = 50_000,
) -> TokenStore:
    """Tokenize all documents into a new store at ``root``, which must not exist yet.

    Empty or null text is stored as just the end-of-document token, and documents never span shards.
    Rows with a null id are dropped because they could never be fetched. Rows are deduplicated by
    id, keeping the text that sorts first. Empty input produces a valid, empty store.
    """
    folder = Folder(docs.sparkSession, root)
    if folder.exists():
        raise FileExistsError(f"ERROR: {root} already exists")
    (folder / "shards").create()
    (folder / "index").create()
    root = folder.uri()
    id_type = "<u2" if vocabulary.largest_id() < 1 << 16 else "<u4"

    locations = _write_shards(docs, root, vocabulary, id_type)
    shard_stats = (
        locations.groupBy("shard").agg(F.sum("length"), F.count("*")).collect()
    )
    num_parts = (
        sum(num_docs for _, _, num_docs in shard_stats) // keys_per_index_part + 1
    )
    _write_index(locations, root, num_parts)

    shard_sizes = {shard: num_tokens for shard, num_tokens, _ in shard_stats}
    shard_starts = accumulate(
        (shard_sizes.get(shard, 0) for shard in range(max(shard_sizes, default=0))),
        initial=0,
    )
    manifest = {
        "id_type": id_type,
        "index_parts": num_parts,
        "shard_starts": list(shard_starts),
    }
    folder.add_text(_MANIFEST_FILE, json.dumps(manifest))
    return TokenStore.open(root)
