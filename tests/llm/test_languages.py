import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from coursepulse.llm.languages import (
    document_languages,
    identify_languages,
    keep_identified,
    train_language_models,
)
from tests.llm.corpora import documents

TRAINING_DATA = [
    ("en", "the cat sat on the mat and the dog sat on the log"),
    ("en", "that is the thing"),
    ("de", "die Katze saß auf der Matte und der Hund auf dem Stamm"),
    ("de", ""),
    ("de", None),
    (None, "zzz zzz zzz"),
]


@pytest.fixture(scope="module")
def models(spark):
    return train_language_models(
        spark.createDataFrame(TRAINING_DATA, "lang string, text string")
    )


def iter_byte_contexts(text, order=3):
    data = b"\xff" * order + text.encode()
    for position in range(order, len(data)):
        yield [data[position - size : position] for size in range(order, -1, -1)], data[
            position
        ]


def reference_code_length(training_texts, text):
    counts_by_context = defaultdict(Counter)
    for training_text in training_texts:
        for contexts, byte in iter_byte_contexts(training_text):
            for context in contexts:
                counts_by_context[context][byte] += 1
    bits = 0.0
    for contexts, byte in iter_byte_contexts(text):
        excluded = set()
        for counts in filter(None, map(counts_by_context.get, contexts)):
            total_weight = len(counts) + sum(
                counts[symbol] for symbol in counts.keys() - excluded
            )
            bits += math.log2(total_weight / (counts[byte] or len(counts)))
            if counts[byte]:
                break
            excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def test_code_lengths_match_reference_implementation(models):
    texts = ["the dog", "", "t", "der Hund saß", "日本語 zzz", "th", "\0the"]
    for lang, actual in zip(models.trees, models.code_lengths(pa.array(texts)).T):
        training_texts = [
            text for label, text in TRAINING_DATA if label == lang and text
        ]
        assert actual == pytest.approx(
            [reference_code_length(training_texts, text) for text in texts]
        )


@pytest.mark.parametrize("context", [b"the", b"xhe", b"qqq", b"\xff\xff\xff"])
def test_next_byte_probabilities_sum_to_one(models, context):
    ngrams = (int.from_bytes(context) << 8) + np.arange(256)
    assert np.exp2(-models.trees["en"].code_lengths(ngrams)).sum() == pytest.approx(1)


def test_held_out_accuracy(spark, sample_dir, sample_documents):
    predictions = {
        row.doc_id: row for row in document_languages(spark, sample_dir).collect()
    }
    assert len(predictions) == len(sample_documents)
    for doc_id, row in predictions.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert 0 <= row.score <= 1
    held_out = [row for row in sample_documents if predictions[row["doc_id"]].held_out]
    assert (
        np.mean(
            [predictions[row["doc_id"]].lang_pred == row["lang"] for row in held_out]
        )
        >= 0.99
    )


def test_handles_edge_cases_and_scores_long_text_without_truncation(spark, models):
    long_text = "the cat sat " * 90_000 + "der Hund saß " * 200_000
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3!"),
        (4, long_text),
        (None, "the cat"),
        (6, "日本語"),
    ]
    docs_df = documents(spark, [*rows, rows[4]]).withColumn("score", F.lit("mine"))
    identified_rows = identify_languages(docs_df, models).collect()
    predictions = {row.doc_id: (row.lang_pred, row.score) for row in identified_rows}
    assert [predictions[doc_id] for doc_id in (1, 2, 3, 4)] == [("und", 0)] * 3 + [
        ("de", 1)
    ]
    filtered_rows = keep_identified(docs_df, models).select("doc_id", "score").collect()
    assert Counter(map(tuple, filtered_rows)) == {(4, "mine"): 1, (None, "mine"): 2}


def test_breaks_ties_alphabetically(spark):
    docs_df = spark.createDataFrame(
        [("b", "same"), ("a", "same")], "lang string, text string"
    )
    row = identify_languages(docs_df, train_language_models(docs_df)).first()
    assert (row.lang_pred, row.score) == ("a", 0.5)


def test_retains_rare_ngrams_in_large_training_corpus(spark):
    training_texts = ["the cat sat on the mat " * 92_000, "room 4071, quick fox"]
    assert len(training_texts[0]) > 2_000_000
    rows = [*[("en", text) for text in training_texts], ("de", "Raum 4072, der Fuchs")]
    trained_models = train_language_models(
        spark.createDataFrame(rows, "lang string, text string")
    )
    text = "quick fox 4071"
    row = identify_languages(documents(spark, [(1, text)]), trained_models).first()
    assert row.bits_per_byte * len(text) == pytest.approx(
        reference_code_length(training_texts, text)
    )
    assert row.lang_pred == "en"


@pytest.mark.parametrize(("order", "bound"), [(0, 25), (3, 80), (6, 110)])
def test_sharded_models_respect_size_limit_and_match_unsharded(spark, order, bound):
    training_df = spark.createDataFrame(
        TRAINING_DATA, "lang string, text string"
    ).coalesce(1)
    unsharded, sharded = (
        train_language_models(training_df, order, size) for size in (10_000, bound)
    )
    assert (
        sharded.part_count > 1 and sharded.terms.count() <= bound * sharded.part_count
    )
    texts = [
        "the dog",
        "the dog",
        "",
        None,
        "12",
        "t",
        "der Hund saß",
        "日本語 zzz",
        "\0the",
    ]
    docs_df = (
        documents(spark, list(enumerate(texts)))
        .withColumn("score", F.lit("mine"))
        .coalesce(1)
    )
    for transform in (identify_languages, keep_identified):
        actual_df = transform(docs_df, sharded)
        expected_df = transform(docs_df, unsharded)
        assert actual_df.dtypes == expected_df.dtypes
        for row, expected_row in zip(
            sorted(actual_df.collect()), sorted(expected_df.collect()), strict=True
        ):
            assert tuple(row) == pytest.approx(tuple(expected_row))


def test_empty_tables(spark, models):
    empty_df = documents(spark, []).withColumn("lang", F.lit("en"))
    assert identify_languages(empty_df, models).collect() == []
    predictions_df = identify_languages(
        documents(spark, [(1, "text")]), train_language_models(empty_df)
    )
    assert predictions_df.first().lang_pred == "und"
