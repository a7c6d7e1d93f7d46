"""Tests for line and document deduplication against a brute-force all-pairs reference."""

import random
import re
import unicodedata
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations, count

import duckdb
import pytest
import xxhash
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from starforge.llm import line_dedup
from starforge.llm.documents import materialize, materialize_with_cleanup
from starforge.llm.golay import with_codeword_indices
from starforge.llm.line_dedup import drop_repeated_lines, repeated_lines
from starforge.llm.near_dedup import (
    find_similar_fingerprint_pairs,
    drop_near_duplicates,
    group_near_duplicates,
)
from starforge.operators.frames import create_small_dataframe
from tests.llm.corpora import (
    COLLIDING_COLUMNS,
    EDGE_CASE_ROWS,
    WORDS,
    documents,
    generate_random_words,
    reference_simhash,
    prose,
    reference_connected_components,
)
from tests.support import get_executed_plan


def edit_words(text, seed, num_edits):
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = rng.choice(WORDS)
    return " ".join(words)


def shuffle_words(text, seed):
    return " ".join(random.Random(seed).sample(text.split(), len(text.split())))


def signed(bits):
    return bits - (bits >> 63 << 64)


def add_typos(text, seed, num_typos):
    rng, chars = random.Random(seed), list(text)
    for i in rng.sample([i for i, char in enumerate(text) if char != " "], num_typos):
        chars[i] = rng.choice(["x", "y" + chars[i], ""])
    return " ".join("".join(chars).split())


@cache
def lines_are_linked(one, other):
    if 5 * abs(len(one) - len(other)) > max(len(one), len(other)):
        return False
    # DuckDB computes edit distance over bytes, so map the two non-ASCII letters to ASCII.
    ascii_lines = [line.translate(str.maketrans("éß", "ES")) for line in (one, other)]
    ((distance,),) = duckdb.execute("SELECT levenshtein(?, ?)", ascii_lines).fetchall()
    return 5 * distance <= max(len(one), len(other))


@pytest.mark.parametrize(("crowd_size", "lines_per_tile"), [(32, 256), (1000, 16)])
def test_line_dedup_matches_brute_force(spark, monkeypatch, crowd_size, lines_per_tile):
    monkeypatch.setattr(line_dedup, "_CROWD", crowd_size)
    monkeypatch.setattr(line_dedup, "_LINES_PER_TILE", lines_per_tile)
    variants = [edit_words(prose(1, 90), seed, 1 + seed % 3) for seed in range(300)]
    anagrams = [shuffle_words(prose(2, 30), seed) for seed in range(30)]
    pairs = [
        edit_words(prose(seed // 2, 60), seed, seed % 2) for seed in range(20, 120)
    ]
    lines = [
        *variants,
        *anagrams,
        *(line + " " + line.split()[0] for line in anagrams),
        *pairs * 2,
    ]
    lines += [prose(seed, 12) for seed in range(200, 240)]
    random.Random(0).shuffle(lines)
    rows = [(i, "\n".join(lines[i : i + 4])) for i in range(0, len(lines), 4)]

    roots = reference_connected_components(
        range(len(lines)), lambda a, b: lines_are_linked(lines[a], lines[b])
    )
    expected = {
        d: "\n".join(lines[n] for n in range(d, d + 4) if roots[n] == n)
        for d, _ in rows
    }
    result_df = drop_repeated_lines(documents(spark, rows)).select("doc_id", "text")
    assert dict(result_df.collect()) == expected
    assert 100 < len(set(roots.values())) < len(set(lines)) - 100


def test_line_dedup_handles_edge_cases(spark):
    extra_rows = [
        (20, "Same, line!\r\n\n---\nsame  LINE\n\n---\nOne\nnew\n"),
        (21, "SAME LINE"),
    ]
    result_df = drop_repeated_lines(documents(spark, EDGE_CASE_ROWS + extra_rows))
    changed_rows = [(6, ""), (20, "Same, line!\r\n\n---\n\n---\nnew\n"), (21, "")]
    expected = [*(row for row in set(EDGE_CASE_ROWS) if row[0] != 6), *changed_rows]
    assert Counter(map(tuple, result_df.collect())) == Counter(
        (*row, *COLLIDING_COLUMNS) for row in expected
    )
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_executed_plan(result_df)
    )


def test_all_characters_except_letters_marks_and_digits_are_word_separators(spark):
    chars = [
        chr(codepoint)
        for codepoint in [*range(0x180), 0x301, 0x2014, 0x4E2D]
        if codepoint != 10
    ]
    rows = [
        (ord(c), f"a{ord(c)} b{ord(c)}\n{c}A{ord(c)}{c}B{ord(c)}{c}") for c in chars
    ]
    actual = drop_repeated_lines(documents(spark, rows), min_similarity=1.0).collect()
    separators = {c for c in chars if unicodedata.category(c)[0] not in "LMN"}
    assert {chr(row.doc_id) for row in actual if "\n" not in row.text} == separators


def test_line_dedup_recall_is_at_least_90_percent_across_lengths(spark):
    cases = defaultdict(list)
    for seed in range(1500):
        num_words = (2, 5, 12, 30, 100)[seed % 5]
        edit_rate = random.Random(-seed).uniform(0, 0.2)
        line = " ".join(generate_random_words(seed + 1, num_words))
        if seed % 2 and num_words > 2:
            cases["words", num_words].append(
                (line, edit_words(line, seed, 1 + int(edit_rate * num_words)))
            )
        else:
            cases["typos", num_words].append(
                (line, add_typos(line, seed, 1 + int(edit_rate * len(line))))
            )
    cases = {
        case: {pair for pair in candidates if lines_are_linked(*pair)}
        for case, candidates in cases.items()
    }
    pairs = sorted(set().union(*cases.values()))
    rows = [(doc_id, "\n".join(pair)) for doc_id, pair in enumerate(pairs)]
    actual = {
        pairs[row.doc_id] for row in repeated_lines(documents(spark, rows)).collect()
    }
    recall = {
        case: len(expected & actual) / len(expected) for case, expected in cases.items()
    }
    assert min(recall.values()) >= 0.9, recall


def test_lines_with_common_words_use_less_scratch_space_than_input(
    spark, monkeypatch, tmp_path
):
    scratch_dirs = (str(tmp_path / str(i)) for i in count())
    monkeypatch.setattr(
        "starforge.llm.documents.scratch_folder", lambda *_: next(scratch_dirs)
    )
    weights = [1 / rank for rank in range(1, len(WORDS) + 1)]
    rows = [
        (n, " ".join(random.Random(n).choices(WORDS, weights, k=50)))
        for n in range(2000)
    ]
    near_duplicate = (len(rows), add_typos(rows[0][1], 0, 5))
    actual = repeated_lines(documents(spark, [*rows, near_duplicate])).collect()
    assert [row.doc_id for row in actual] == [near_duplicate[0]]
    scratch_bytes = sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
    assert scratch_bytes < sum(len(text) for _, text in rows)


def test_line_dedup_cleans_up_intermediate_tables(spark, monkeypatch, tmp_path):
    counter = count()

    def fake_scratch_folder(_, label):
        return str(tmp_path / f"{label}.{next(counter)}")

    monkeypatch.setattr("starforge.llm.documents.scratch_folder", fake_scratch_folder)
    rows = [(1, prose(1, 40)), (2, edit_words(prose(1, 40), 3, 2))]
    result_df = drop_repeated_lines(materialize(documents(spark, rows), "input"))
    assert sorted(path.stem for path in tmp_path.iterdir()) == [
        "input",
        "repeated-lines",
    ]
    assert dict(result_df.select("doc_id", "text").collect()) == {1: rows[0][1], 2: ""}


def test_failed_materialization_removes_only_directories_it_created(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(
        "starforge.llm.documents.scratch_folder", lambda _, n: str(tmp_path / n)
    )
    existing_df = materialize(spark.range(3), "taken")
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        materialize_with_cleanup(
            lambda: materialize(materialize(spark.range(5), "step"), "taken"), "result"
        )
    assert [path.name for path in tmp_path.iterdir()] == [
        "taken"
    ] and existing_df.count() == 3


def test_splitting_passes_by_scale_and_key_finds_all_duplicates(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "_MIN_PASS_BYTES", 0)
    monkeypatch.setattr(line_dedup, "_MEMBER_ROW_BYTES", 10)
    monkeypatch.setattr(line_dedup, "_CLOSE_SEEDS", 1000)
    lines = [
        " ".join(generate_random_words(num_words, num_words))
        for num_words in range(6, 60, 4)
    ]
    rows = [
        (n, f"{line}\n{line}a\n{add_typos(line, n, 1)}") for n, line in enumerate(lines)
    ]
    result_df = drop_repeated_lines(documents(spark, rows)).select("doc_id", "text")
    assert dict(result_df.collect()) == dict(enumerate(lines))


@pytest.mark.parametrize("pass_bytes", [150_000, 1 << 30])
def test_deduplicates_shifted_repetitive_and_unspaced_lines(
    spark, monkeypatch, pass_bytes
):
    monkeypatch.setattr(line_dedup, "_MIN_PASS_BYTES", pass_bytes)
    # The Chinese lines are generated from random characters.
    cjk_chars = [chr(codepoint) for codepoint in range(0x4E00, 0x5200)]
    unspaced = [
        "".join(random.Random(seed).choices(cjk_chars, k=200)) for seed in range(10)
    ]
    lines = [prose(seed, 60) for seed in range(30)]
    pairs = [
        *((line, f"{prose(100 + n, 8)} {line}") for n, line in enumerate(lines[:10])),
        *(
            (line, f"{line[25:]} {prose(200 + n, 3)}")
            for n, line in enumerate(lines[10:20])
        ),
        *((line, unspaced[n][:40] + line) for n, line in enumerate(lines[20:])),
        *((line, add_typos(line, n, 15)) for n, line in enumerate(unspaced)),
        *((f"{word} " * 400, f"{word} " * 440) for word in WORDS[:5]),
        ("z" * 3000, "z" * 1500 + "q" + "z" * 1400),
        ("eding in", "eding enin"),
    ]
    rows = [(doc_id, "\n".join(pair)) for doc_id, pair in enumerate(pairs)]
    result_df = drop_repeated_lines(documents(spark, rows)).select("doc_id", "text")
    assert dict(result_df.collect()) == {
        doc_id: pair[0] for doc_id, pair in enumerate(pairs)
    }


def test_finds_duplicate_lines_above_broadcast_threshold(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "MAX_BROADCAST_ROWS", 0)
    rows = [(1, prose(1, 40)), (2, prose(2, 40)), (3, edit_words(prose(1, 40), 3, 2))]
    assert [row.doc_id for row in repeated_lines(documents(spark, rows)).collect()] == [
        3
    ]


@pytest.mark.parametrize("crowd_size", [32, 4])
def test_clusters_near_duplicates_without_enumerating_all_pairs(
    spark, monkeypatch, crowd_size
):
    monkeypatch.setattr(line_dedup, "_CROWD", crowd_size)
    original_filter = line_dedup._LineClusterer._promising
    candidate_dfs = []

    def filter_spy(*args):
        candidate_dfs.append(original_filter(*args))
        return candidate_dfs[-1]

    monkeypatch.setattr(line_dedup._LineClusterer, "_promising", filter_spy)
    near_duplicates = [(n, edit_words(prose(n % 4, 60), n, 1)) for n in range(120)]
    # These lines share a prefix, so they collide in many buckets, but are not near-duplicates.
    shared_prefix_rows = [
        (200 + n, f"{prose(9, 40)} {prose(10 + n, 25)}") for n in range(8)
    ]
    actual = repeated_lines(
        documents(spark, near_duplicates + shared_prefix_rows)
    ).collect()
    assert sorted(row.doc_id for row in actual) == list(range(4, 120))
    pivot_pairs, *search_batches = (
        [(row.one, row.other) for row in df.collect()] for df in candidate_dfs
    )
    pair_counts = Counter(pair for pairs in search_batches for pair in pairs)
    assert len(pivot_pairs) < 3 * len(near_duplicates + shared_prefix_rows)
    assert set(pair_counts.values()) == {1} and len(pair_counts) <= len(
        list(combinations(shared_prefix_rows, 2))
    )


def test_two_line_buckets_are_linked_without_pair_search(spark, monkeypatch):
    original_fn, member_counts = line_dedup._seats, []

    def member_count_spy(members_df):
        member_counts.append(members_df.count())
        return original_fn(members_df)

    monkeypatch.setattr(line_dedup, "_seats", member_count_spy)
    monkeypatch.setattr(line_dedup, "_CLOSE_SEEDS", 1000)
    lines = [" ".join(generate_random_words(seed, 60)) for seed in range(1, 21)]
    rows = [(n, f"{line}\n{add_typos(line, n, 6)}") for n, line in enumerate(lines)]
    actual = (
        repeated_lines(documents(spark, rows)).select("doc_id", "line_no").collect()
    )
    assert sorted(actual) == [(n, 1) for n, _ in rows]
    assert member_counts == [0]


def test_shared_prefix_lines_skip_upper_bound_and_are_compared_in_reverse(
    spark, monkeypatch
):
    def fail_on_shared_prefix(name, one, other, max_edits):
        same_prefix = F.substring(one, 1, 100) == F.substring(other, 1, 100)
        return F.when(same_prefix, error_expr).otherwise(
            call_function(name, one, other, max_edits)
        )

    call_function = F.call_function
    error_expr = F.raise_error(F.lit("needless work")).cast("int")
    monkeypatch.setattr(F, "call_function", fail_on_shared_prefix)
    monkeypatch.setattr(line_dedup, "_edits_at_most", lambda *_: error_expr)
    prefix, suffix, other_suffix = (
        " ".join(generate_random_words(seed, 80))[:300] for seed in (1, 2, 3)
    )
    edited_suffix = "".join(
        "0" if i % 4 == 0 else char for i, char in enumerate(suffix)
    )
    texts = [prefix + suffix, prefix + edited_suffix, prefix + other_suffix]
    actual = repeated_lines(documents(spark, list(enumerate(texts)))).collect()
    assert [row.doc_id for row in actual] == [1]


def test_long_lines_skip_full_edit_distance(spark, monkeypatch):
    def fail_on_levenshtein(name, *args):
        is_levenshtein = name == "levenshtein"
        return (
            F.raise_error(name).cast("int")
            if is_levenshtein
            else call_function(name, *args)
        )

    call_function = F.call_function
    monkeypatch.setattr(F, "call_function", fail_on_levenshtein)
    line, prefix = prose(1, 1000), "ab " * 1200
    texts = [line, add_typos(line, 1, 400), prefix + "cd " * 800, prefix + "ef " * 800]
    actual = repeated_lines(documents(spark, list(enumerate(texts)))).collect()
    assert [row.doc_id for row in actual] == [1]


def test_edit_distance_is_within_lower_and_upper_bounds(spark):
    # The lines are generated from random characters of one to four UTF-8 bytes.
    rng = random.Random(0)
    lines = [
        "".join(rng.choices("ab é中𠀀", k=size))
        for size in (1, 2, 255, 256, 257, 700, 900)
    ]
    lines += [add_typos(lines[-1], 1, 60), lines[-1][30:], lines[-1][::-1]]
    pairs_df = create_small_dataframe(
        spark, [(a, b) for a in lines for b in lines], "a string, b string"
    )
    distance_fns = (
        line_dedup._edit_distance_lower_bound,
        F.levenshtein,
        line_dedup._edit_distance_upper_bound,
    )
    actual = pairs_df.select(
        *[fn(pairs_df.a, pairs_df.b) for fn in distance_fns]
    ).collect()
    assert all(lower <= exact <= upper for lower, exact, upper in actual)


def test_words_within_hamming_distance_two_share_a_golay_key(spark):
    centres = random.Random(1).sample(range(1 << 23), 40)
    masks = [a | b for a, b in combinations([0, *(1 << bit for bit in range(23))], 2)]
    words = {centre ^ mask for centre in centres for mask in [0, *masks]}
    words_df = create_small_dataframe(
        spark, [(word, word) for word in words], "word long, key long"
    )
    keys = defaultdict(set)
    for word, key in with_codeword_indices(words_df, "key").collect():
        keys[word].add(key)
    assert {len(word_keys) for word_keys in keys.values()} == {1, 6}
    assert all(
        keys[centre] & keys[centre ^ mask] for centre in centres for mask in masks
    )


@pytest.mark.parametrize("distance", [0, 2, 3, 5])
def test_finds_all_fingerprint_pairs_within_hamming_distance(spark, distance):
    rng = random.Random(distance)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(30))]
    fingerprints = {
        centre ^ sum(1 << bit for bit in rng.sample(range(64), flips % 7))
        for centre in centres
        for flips in range(35)
    }
    fingerprints_df = create_small_dataframe(
        spark, [[signed(bits)] for bits in fingerprints], "fingerprint long"
    )
    pairs = (
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= distance
    )
    actual = set(
        map(tuple, find_similar_fingerprint_pairs(fingerprints_df, distance).collect())
    )
    assert actual == {tuple(sorted(map(signed, pair))) for pair in pairs}


def document_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1)) if words
    ]
    return reference_simhash(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    )


def test_near_duplicate_groups_match_brute_force(spark):
    rows = [(n, edit_words(prose(n % 5, 500), n, n % 3)) for n in range(120)]
    fingerprints = {doc_id: document_fingerprint(text) for doc_id, text in rows}
    roots = reference_connected_components(
        fingerprints, lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    )
    actual = group_near_duplicates(documents(spark, rows)).drop("text_hash").collect()
    assert sorted(actual) == [
        (d, signed(fingerprints[d]), roots[d], d == roots[d]) for d in fingerprints
    ]
    assert 5 <= len(set(roots.values())) < len(set(fingerprints.values()))


def test_near_dedup_handles_edge_cases(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    groups = group_near_duplicates(docs).collect()
    assert Counter((row.doc_id, row.fingerprint) for row in groups) == Counter(
        (doc_id, signed(document_fingerprint(text)))
        for doc_id, text in set(EDGE_CASE_ROWS)
    )
    expected = [
        row
        for row in set(EDGE_CASE_ROWS)
        if row[0] not in (2, 3, 6) and row != (None, None)
    ]
    actual = Counter(map(tuple, drop_near_duplicates(docs).collect()))
    assert actual == Counter((*row, *COLLIDING_COLUMNS) for row in expected)


@pytest.mark.parametrize("operator", [drop_repeated_lines, drop_near_duplicates])
def test_empty_input_returns_empty_result_with_same_schema(spark, operator):
    docs = documents(spark, [])
    result_df = operator(docs)
    assert result_df.dtypes == docs.dtypes and result_df.isEmpty()
