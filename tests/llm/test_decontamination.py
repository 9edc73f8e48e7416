import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from coursepulse.llm.alignment import align
from coursepulse.llm.decontamination import (
    benchmark_contamination,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpora import documents, edited, random_words

SEQUENCES = st.lists(st.integers(0, 3), max_size=14)


def benchmark(spark, rows):
    return documents(spark, rows).withColumnRenamed("doc_id", "item_id")


def reference_alignment_score(item, passage):
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for row, column in np.ndindex(len(item), len(passage)):
        diagonal_score = scores[row, column] + (
            2 if item[row] == passage[column] else -1
        )
        gap_score = max(scores[row, column + 1], scores[row + 1, column]) - 1
        scores[row + 1, column + 1] = max(0, diagonal_score, gap_score)
    return scores.max()


@settings(max_examples=200, deadline=None, database=None)
@given(SEQUENCES, SEQUENCES)
def test_alignment_matches_reference_smith_waterman(item, passage):
    alignment = align(np.array(item), np.array(passage))
    assert alignment.score == reference_alignment_score(item, passage)
    assert alignment.score == reference_alignment_score(
        item, passage[alignment.start : alignment.end]
    )


@pytest.mark.parametrize("part_bytes", [1 << 20, 4000])
def test_flags_near_duplicates_but_not_clean_documents(spark, part_bytes):
    rng = random.Random(1)
    items = [random_words(rng, 40) for _ in range(30)]
    texts = [
        random_words(rng, 50) + edited(rng, item, i % 9) + random_words(rng, 50)
        for i, item in enumerate(items)
    ]
    texts += [random_words(rng, 30) + item[:5] + rng.sample(item, 40) for item in items]
    docs_df = documents(
        spark, [(key, ", ".join(text).upper()) for key, text in enumerate(texts)]
    )
    benchmark_df = benchmark(
        spark, [(key, " ".join(item)) for key, item in enumerate(items)]
    )
    matches = sorted(
        find_contamination(docs_df, benchmark_df, part_bytes=part_bytes).collect()
    )
    assert [(row.doc_id, row.item_id) for row in matches] == [
        (key, key) for key in range(30)
    ]
    assert tuple(matches[0]) == (0, 0, 80, 1.0, 50, 40)


def test_sample_contamination_matches_substring_search(spark, sample_dir, sample_texts):
    def normalise(text):
        return " ".join(["", *re.findall(r"[^\W_]+", text.lower()), ""])

    items = list(
        map(
            normalise,
            pq.read_table(f"{sample_dir}/benchmark.parquet")["text"].to_pylist(),
        )
    )
    texts = {doc_id: normalise(text) for doc_id, text in sample_texts}
    exact_match_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    result = benchmark_contamination(spark, sample_dir).collect()
    assert len(result) == len(texts)
    assert {row.doc_id for row in result if row.similarity == 1} == exact_match_ids
    assert (
        len(exact_match_ids)
        <= sum(row.contaminated for row in result)
        <= 1.2 * len(exact_match_ids)
    )


def test_drop_contaminated_handles_edge_cases_skew_and_common_phrases(spark):
    rng = random.Random(2)
    item = " ".join(random_words(rng, 20))
    long_text = " ".join(random_words(rng, 200_000))
    rows = [
        (1, None),
        (2, ""),
        (3, f"{long_text} {item}"),
        (4, long_text),
        (5, "of the and " * 20_000),
    ]
    rows += [
        (None, item),
        (3, f"{long_text} {item}"),
        *[(key, item) for key in range(10, 300)],
    ]
    docs_df = documents(spark, rows).withColumns(
        {"item_id": F.lit("x"), "score": F.lit("y")}
    )
    items = [(1, item), (1, item), (None, item), (2, None), (3, ""), (4, "of the and")]
    benchmark_df = benchmark(spark, items)
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.dtypes == docs_df.dtypes
    assert {row.doc_id for row in clean_df.select("doc_id").collect()} == {
        1,
        2,
        4,
        5,
        None,
    }


def test_shared_instruction_template_is_not_contamination(spark):
    rng = random.Random(3)
    instruction, duplicate_item = (" ".join(random_words(rng, 20)) for _ in range(2))
    items = [f"{instruction} {' '.join(random_words(rng, 15))}" for _ in range(200)] + [
        duplicate_item
    ] * 40
    texts = [
        f"{instruction} {' '.join(random_words(rng, 15))}",
        items[7],
        duplicate_item,
    ]
    docs_df = documents(spark, list(enumerate(texts)))
    benchmark_df = benchmark(spark, list(enumerate(items)))
    matches = (
        find_contamination(docs_df, benchmark_df)
        .select("doc_id", "item_id", "similarity")
        .collect()
    )
    assert sorted(map(tuple, matches)) == [
        (1, 7, 1.0),
        *[(2, key, 1.0) for key in range(200, 240)],
    ]
    assert (
        find_contamination(docs_df, benchmark_df, template_items=201)
        .where("doc_id = 0")
        .count()
        == 200
    )


@pytest.mark.parametrize("part_bytes", [1 << 20, 40_000])
def test_shared_content_matches_all_its_items_regardless_of_partitioning(
    spark, part_bytes
):
    rng = random.Random(4)

    def make_text(num_words):
        return " ".join(random_words(rng, num_words))

    instruction, prefix, suffix, passage, note = map(make_text, (20, 20, 19, 200, 20))
    items = [f"{instruction} {prefix} {i} {suffix}" for i in range(32)]
    items += [f"{passage} {make_text(10 + 6 * i)}" for i in range(32)]
    items += [f"{instruction} {make_text(30)}" for _ in range(40)]
    items += [f"{note} {make_text(30)}" for _ in range(32)]
    texts = [f"{prefix} 999 {suffix}", passage, instruction, note, items[7]]
    docs_df = documents(spark, list(enumerate(texts)))
    benchmark_df = benchmark(spark, list(enumerate(items)))
    matches_df = find_contamination(
        docs_df, benchmark_df, part_bytes=part_bytes
    ).select("doc_id", "item_id", "score")
    expected = [(0, key, 77) for key in range(32)] + [
        (1, key, 400) for key in range(32, 64)
    ]
    expected += [(4, key, 120 if key == 7 else 117) for key in range(32)]
    assert sorted(map(tuple, matches_df.collect())) == expected


def test_empty_tables(spark):
    rows = [(1, "a text of more than eight words is always rare enough")]
    assert find_contamination(documents(spark, []), benchmark(spark, rows)).isEmpty()
    assert find_contamination(documents(spark, rows), benchmark(spark, [])).isEmpty()
