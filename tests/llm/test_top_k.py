import random

import pytest
from pyspark.sql import functions as F

from starforge.llm.top_k import top_k
from starforge.operators.frames import create_small_dataframe


def create_vectors_df(spark, rows):
    df = create_small_dataframe(
        spark, rows, "vec_id long, vector array<long>"
    ).repartition(3)
    return df.withColumns(
        dict.fromkeys(["score", "rank", "query_id", "cell"], F.lit("clash"))
    )


def brute_force_top_k(queries, candidates, k):
    for query_id, query in sorted(queries):
        scores = [
            (-sum(map(int.__mul__, query, v)), n)
            for n, v in candidates
            if n != query_id
        ]
        for rank, (negated_score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -negated_score


@pytest.mark.parametrize(
    ("largest", "k", "block"), [(1, 10, 8), (1000, 3, 99), (2**28, 10, 99)]
)
def test_top_k_matches_brute_force(spark, largest, k, block):
    rng = random.Random(largest)
    rows = [(n, [rng.randint(-largest, largest) for _ in range(6)]) for n in range(400)]
    rows += [(n, rows[0][1]) for n in range(-200, 0)]
    actual = top_k(
        create_vectors_df(spark, rows[::40]), create_vectors_df(spark, rows), k, block
    ).collect()
    assert sorted(actual) == list(brute_force_top_k(rows[::40], rows, k))


def test_handles_edge_case_vectors_and_fewer_than_k_candidates(spark):
    valid_rows = [
        (1, [2, -3]),
        (2, [5]),
        (3, []),
        (4, [0, 0, 0]),
        (5, [-1, 1, 9]),
        (5, [-1, 1, 9]),
    ]
    df = create_vectors_df(
        spark, [*valid_rows, (6, None), (7, [1, None]), (None, [1, 1])]
    )
    assert sorted(top_k(df, df).collect()) == list(
        brute_force_top_k(valid_rows[:5], valid_rows, 10)
    )


def test_returns_no_rows_without_queries_or_candidates(spark):
    single_df = create_vectors_df(spark, [(1, [1])])
    empty_df = create_vectors_df(spark, [])
    for queries, candidates in [
        (empty_df, single_df),
        (single_df, empty_df),
        (single_df, single_df),
    ]:
        result_df = top_k(queries, candidates)
        assert (
            result_df.columns == ["query_id", "rank", "vec_id", "score"]
            and result_df.isEmpty()
        )


def test_raises_when_scores_could_overflow(spark):
    df = create_vectors_df(spark, [(1, [2**31]), (2, [2**31])])
    with pytest.raises(ValueError, match="overflow"):
        top_k(df, df)
