import hashlib
import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from coursepulse.llm.repeats import (
    remove_repeated_spans,
    remove_repeats,
    repeated_passages,
)
from coursepulse.llm.suffix_array import build_lcp_array, build_suffix_array
from tests.llm.corpora import documents, edited, get_final_plan, random_words


def reference_remove_repeats(rows, min_length):
    """Return each row's ID, removed spans and remaining bytes, computed by brute force."""
    encoded = sorted((doc_id, (text or "").encode()) for doc_id, text in rows)
    first_doc_by_window, result = {}, []
    for doc_id, data in encoded:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if (
                first_doc_by_window.setdefault(data[start : start + min_length], doc_id)
                < doc_id
            ):
                removal_mask[start : start + min_length] = b"\1" * min_length
        spans = [
            (run.start(), len(run[0])) for run in re.finditer(b"\1+", removal_mask)
        ]
        result.append(
            (
                doc_id,
                spans,
                bytes(byte for byte, removed in zip(data, removal_mask) if not removed),
            )
        )
    return sorted(result)


def run_remove_repeats(spark, rows, min_length, **options):
    result = remove_repeated_spans(
        documents(spark, rows), min_length, **options
    ).collect()
    return sorted(
        (row.doc_id, list(map(tuple, row.removed)), bytes(row.kept)) for row in result
    )


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.sampled_from([0, 1, 2, 200, 255]), max_size=60), st.integers(1, 70))
def test_two_stage_sort_orders_suffixes_up_to_depth(values, depth):
    data = bytes(values)
    text = np.array(values, np.uint8)
    suffix_array = build_suffix_array(text, depth)
    prefixes = [data[start : start + depth] for start in suffix_array]
    assert sorted(suffix_array) == list(range(len(data)))
    assert prefixes == sorted(prefixes)
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]
    assert build_lcp_array(text, suffix_array, depth).tolist() == expected_lcp


def test_sample_documents_match_brute_force(spark, sample_dir, sample_texts):
    expected = []
    for doc_id, spans, remaining in reference_remove_repeats(sample_texts, 50):
        n_removed = sum(length for _, length in spans)
        digest = hashlib.sha256(remaining).hexdigest()
        expected.append(
            (doc_id, n_removed + len(remaining), n_removed, len(spans), digest)
        )
    assert (
        sorted(map(tuple, repeated_passages(spark, sample_dir).collect())) == expected
    )


@pytest.mark.parametrize(
    "length, copies_per_salt", [(50, 256), (50, 2), (7, 3), (1, 256)]
)
def test_duplicates_and_edge_cases_match_brute_force(spark, length, copies_per_salt):
    rng = random.Random(length)
    original = random_words(rng, 80)
    shared_line = " ".join(random_words(rng, 6))
    texts = [" ".join(edited(rng, original, rng.randrange(4))) for _ in range(60)]
    texts += [
        " ".join([*random_words(rng, 9), shared_line, *random_words(rng, 9, "ab")])
        for _ in range(60)
    ]
    texts += [
        None,
        "",
        "x" * 49,
        "x" * 50,
        "x" * 51,
        "\0" * 70,
        "\0" * 60,
        "ab" * 400,
        "ba" * 30,
    ]
    rng.shuffle(texts)
    rows = [(3 * i - 100, text) for i, text in enumerate(texts)]
    rows += [
        *rows[:5],
        (rows[7][0], " ".join(original)),
        (2**63 - 1, " ".join(original)),
    ]
    actual = run_remove_repeats(
        spark, rows, length, copies_per_salt=copies_per_salt, group_bytes=4000
    )
    assert actual == reference_remove_repeats(rows, length)


def test_very_long_and_periodic_texts(spark):
    long_text = " ".join(random_words(random.Random(1), 60_000))
    rows = [
        (1, "a" * 300_000),
        (2, long_text),
        (3, "tick tock " * 30_000),
        (4, "a" * 200_000),
    ]
    rows += [(5, long_text[1000:200_000] + "!"), (6, "tock tick " * 20_000)]
    assert run_remove_repeats(spark, rows, 50) == reference_remove_repeats(rows, 50)


def test_matches_never_cross_document_boundaries(spark):
    head = "abcdefghijklmnopqrstuvwxyz0123"
    tail = "ABCDEFGHIJKLMNOPQRSTUVWXYZ4567"
    rows = [(1, head), (2, tail), (3, head + tail)]
    assert not any(spans for _, spans, _ in run_remove_repeats(spark, rows, 50))


def test_remove_repeats_preserves_columns_and_utf8_boundaries(spark):
    passage = "a passage that is long enough to count as a repeated one"
    rows = [
        (1, f"{passage}é"),
        (2, f"Ü {passage}è end"),
        (3, passage),
        (4, None),
        (None, passage),
    ]
    conflicting_cols = {
        name: F.lit(name) for name in ("kept", "row", "group", "others", "n_bytes")
    }
    docs = documents(spark, rows).withColumns(
        {"n_chars": F.length("text"), **conflicting_cols}
    )
    result = remove_repeats(docs)
    assert result.dtypes == docs.dtypes
    assert {
        row.doc_id: (row.text, row.n_chars, row.kept) for row in result.collect()
    } == {
        1: (f"{passage}é", 57, "kept"),
        2: ("Ü  end", 6, "kept"),
        4: ("", 0, "kept"),
        None: (passage, 56, "kept"),
    }
    assert (
        remove_repeated_spans(docs).where("row = 'row' and group = 'group'").count()
        == 5
    )


def test_empty_table(spark):
    assert run_remove_repeats(spark, [], 50) == []


def test_all_three_passes_share_one_text_shuffle(spark, sample_dir):
    plan = get_final_plan(repeated_passages(spark, sample_dir))
    assert plan.count("FileScan") == 1
    assert plan.count("ReusedExchange") == 2
