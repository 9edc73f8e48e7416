import math
import random

import pytest
from pyspark.sql import functions as F

from coursepulse.llm.search import nearest_embeddings, quantize, top_matches
from tests.comparing import assert_tables_equal
from tests.llm.corpora import run_reference_sql


def reference_top_matches(vectors, k):
    result = []
    for query_id, query in vectors.items():
        candidates = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        )
        for rank, (neg_score, vec_id) in enumerate(candidates[:k], 1):
            result.append((query_id, rank, vec_id, -neg_score))
    return sorted(result)


def run_top_matches(vectors_df, *options):
    return sorted(map(tuple, top_matches(vectors_df, vectors_df, *options).collect()))


def table(spark, rows, element_type="long"):
    return spark.createDataFrame(rows, f"vec_id long, embedding array<{element_type}>")


def test_sample_embeddings_match_reference_sql(spark, sample_dir):
    expected = run_reference_sql("nearest_embeddings", "embeddings", sample_dir)
    assert_tables_equal(nearest_embeddings(spark, sample_dir), expected)


@pytest.mark.parametrize("sizes", [(), (40, 11, 3)])
def test_ties_and_mixed_dimensions_across_shards(spark, sizes):
    rng = random.Random(1)
    vectors = {
        key: rng.choices([-1, 0, 1], k=rng.randint(0, 4)) for key in range(-20, 100)
    }
    vectors |= dict.fromkeys(range(100, 160), [1, 1, 0, 1])
    rows = [
        *vectors.items(),
        (100, vectors[100]),
        (101, [0, 9, 9, 9]),
        (None, [5]),
        (999, None),
    ]
    vectors_df = table(spark, rows).withColumns(
        {"shard": F.lit("x"), "score": F.lit("y")}
    )
    assert run_top_matches(vectors_df, 5, *sizes) == reference_top_matches(vectors, 5)


def test_scores_are_exact_beyond_double_precision(spark):
    vectors = {1: [2**30 + 1, 1], 2: [2**30 + 1, 2], 3: [2**30 + 1, 3]}
    assert run_top_matches(
        table(spark, list(vectors.items()))
    ) == reference_top_matches(vectors, 5)


def test_vectors_with_null_or_non_finite_components_are_excluded(spark):
    rows = [(1, [0.5, -0.001]), (2, [1.0, 1.0]), (3, [None, 1.0]), (4, [math.nan])]
    vectors_df = table(spark, [*rows, (5, [-math.inf]), (6, None)], "double")
    assert run_top_matches(quantize(vectors_df)) == reference_top_matches(
        {1: [128, -1], 2: [256, 256]}, 5
    )
    assert run_top_matches(vectors_df) == [(1, 1, 2, 0.499), (2, 1, 1, 0.499)]


def test_empty_table_and_single_row(spark):
    assert (
        run_top_matches(table(spark, []))
        == run_top_matches(table(spark, [(1, [1])]))
        == []
    )
