"""Tests for tokenization, sequence packing, and the token store."""

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as trials
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from starforge.llm.packing import (
    AttentionCost,
    Piece,
    assign_to_sequences,
    pack_documents,
)
from starforge.llm.perfect_hash import compute_buckets, find_pilots, compute_slots
from starforge.llm.token_store import TokenStore, write_token_store
from starforge.llm.tokenization import Vocabulary
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    reference_token_ids,
    prose,
    vocabulary,
)
from tests.support import to_row_multiset

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"
FRAGMENTS = [*"  aB1.,^'sΣé́\n\t\x1c\x85  　😀", "'ll", "<|endoftext|>"]
ROWS = [*EDGE_CASE_ROWS, *((100 + n, prose(n, n * n % 97)) for n in range(300))]


@pytest.mark.parametrize("name", [BYTES, WORDS])
@trials(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), max_size=4)
)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    ids, offsets = vocabulary(name).encode(pa.array(texts, pa.string()))
    actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [reference_token_ids(name, text) for text in texts]


def build_unsplit_vocabulary():
    tokenizer = Tokenizer(models.WordLevel({"?": 0, "one two": 70_000}, unk_token="?"))
    return Vocabulary(tokenizer.to_str(), end_id=2)


def test_text_is_not_split_when_tokenizer_merges_across_spaces():
    assert build_unsplit_vocabulary().encode(pa.array(["one two"]))[0].tolist() == [
        70_000,
        2,
    ]


def test_lowest_cost_sequence_is_not_always_the_shortest():
    *_, by_cost = assign_to_sequences([6, 4, 3, 2], 10, AttentionCost(quadratic=1))
    *_, by_length = assign_to_sequences([6, 4, 3, 2], 10, AttentionCost(quadratic=0))
    assert by_cost == Piece(document=3, start=0, length=2, sequence=1, offset=7)
    assert by_length == Piece(document=3, start=0, length=2, sequence=0, offset=6)


@trials(deadline=None)
@given(st.lists(st.integers(1, 40), max_size=40))
def test_assigns_each_piece_to_lowest_cost_sequence_with_capacity(lengths):
    cost = AttentionCost(quadratic=0.25)
    sequences = range(-(-sum(lengths) // 16))
    sequence_lengths = Counter()
    sequence_costs = Counter()
    remaining = list(lengths)
    for piece in assign_to_sequences(lengths, 16, cost):
        assert (
            remaining[piece.document]
            == max(remaining)
            == lengths[piece.document] - piece.start
        )
        candidates = [
            s for s in sequences if sequence_lengths[s] + max(remaining) <= 16
        ]
        if candidates:
            assert piece.sequence == min(candidates, key=sequence_costs.__getitem__)
            assert piece.length == max(remaining)
        assert piece.offset == sequence_lengths[piece.sequence] <= 16 - piece.length
        sequence_lengths[piece.sequence] += piece.length
        sequence_costs[piece.sequence] += cost(piece.length)
        remaining[piece.document] -= piece.length
    assert not any(remaining)


def test_packing_places_every_token_once_with_little_padding(spark):
    packed_df = pack_documents(
        documents(spark, ROWS), vocabulary(WORDS), capacity=512, pool_bytes=100_000
    )
    packed_tokens = Counter()
    sequence_lengths = defaultdict(int)
    for piece in packed_df.orderBy("offset").collect():
        ids = np.frombuffer(piece.ids, "<u4").tolist()
        assert piece.offset == sequence_lengths[
            piece.sequence_id
        ] and piece.length == len(ids)
        sequence_lengths[piece.sequence_id] += len(ids)
        packed_tokens.update(
            (piece.doc_id, piece.doc_tokens, *entry)
            for entry in enumerate(ids, piece.start)
        )
    encoded = [(doc_id, reference_token_ids(WORDS, text)) for doc_id, text in ROWS]
    assert packed_tokens == Counter(
        (d, len(ids), *entry) for d, ids in encoded for entry in enumerate(ids)
    )
    assert max(
        sequence_lengths.values()
    ) == 512 and packed_tokens.total() > 0.98 * 512 * len(sequence_lengths)


def test_packing_is_independent_of_input_order(spark):
    forward_df, reversed_df = (
        pack_documents(documents(spark, rows), vocabulary(WORDS))
        for rows in (ROWS, ROWS[::-1])
    )
    assert to_row_multiset(forward_df) == to_row_multiset(reversed_df)


def test_packing_empty_input_returns_no_sequences(spark):
    assert pack_documents(documents(spark, []), vocabulary(WORDS)).isEmpty()


@pytest.mark.parametrize("size", [0, 1, 2, 3, 10, 20_000])
def test_hash_function_is_minimal_and_perfect(size):
    keys = np.array(random.Random(size).sample(range(-(2**61), 2**61), size), np.int64)
    pilots = find_pilots(keys)
    assert sorted(
        compute_slots(keys, pilots[compute_buckets(keys, size)], size)
    ) == list(range(size))


def test_token_store_round_trip(spark, tmp_path, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    root = tmp_path / "token store"
    write_token_store(
        documents(spark, ROWS), str(root), vocabulary(BYTES), keys_per_index_part=3
    )
    first_texts = dict(
        sorted(((d, t or "") for d, t in ROWS if d is not None), reverse=True)
    )
    expected = {
        d: reference_token_ids(BYTES, text) for d, text in sorted(first_texts.items())
    }

    shards = sorted((root / "shards").glob("*.ids"))
    stream = np.concatenate([np.fromfile(shard, "<u2") for shard in shards]).tolist()
    assert len(shards) > 1 and stream == [
        token for ids in expected.values() for token in ids
    ]

    store = TokenStore.open(str(root))
    assert {doc_id: store.get(doc_id).tolist() for doc_id in expected} == expected
    assert all(store.get(missing_id) is None for missing_id in range(1000, 1500))

    keys = [(doc_id, None) for doc_id in [*expected, *range(1000, 1500), None, 7]]
    fetched = store.fetch(documents(spark, keys)).collect()
    assert Counter(row.doc_id for row in fetched) == Counter([*expected, 7])
    for doc_id, start, n_tokens, ids in fetched:
        assert np.frombuffer(ids, "<u4").tolist() == expected[doc_id]
        assert stream[start : start + n_tokens] == expected[doc_id]


def test_large_token_ids_are_stored_in_32_bits(spark, tmp_path):
    docs = documents(spark, [(5, "one two")])
    store = write_token_store(docs, str(tmp_path / "store"), build_unsplit_vocabulary())
    assert store.get(5).tolist() == [70_000, 2]


def test_empty_store_returns_no_results_and_rejects_overwrite(spark, tmp_path):
    store = write_token_store(
        documents(spark, []), str(tmp_path / "store"), vocabulary(BYTES)
    )
    assert (
        store.get(1) is None and store.fetch(documents(spark, EDGE_CASE_ROWS)).isEmpty()
    )
    with pytest.raises(FileExistsError):
        write_token_store(
            documents(spark, EDGE_CASE_ROWS), str(tmp_path / "store"), vocabulary(BYTES)
        )
