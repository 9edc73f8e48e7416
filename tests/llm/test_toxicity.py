import random
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from coursepulse.llm.tasks import read_table
from coursepulse.llm.toxicity import (
    document_toxicity,
    fit_logistic,
    sample_labelled_documents,
    predict_out_of_fold,
    score_toxicity,
    train_classifier_chain,
    with_keyword_categories,
)
from tests.llm.corpora import documents, random_words


@pytest.fixture(scope="module")
def chain(spark):
    # The abusive words are synthetic test data.
    rng, rows = random.Random(1), []
    for i in range(300):
        insult, threat = i % 5 == 0, i % 7 == 0
        words = random_words(rng, 20) + ["grobnik"] * insult + ["smashwort"] * threat
        rng.shuffle(words)
        rows.append((" ".join(words), insult, threat, insult or threat))
    rows += [
        (None, False, False, False),
        ("grobnik", None, False, True),
        *[rows[1]] * 100,
    ]
    schema = "text string, insult boolean, threat boolean, toxic boolean"
    train_df = spark.createDataFrame(rows, schema)
    return train_classifier_chain(train_df, ["insult", "threat", "toxic"])


def test_held_out_precision_and_recall(spark, sample_dir):
    large_sample_dir = sample_dir.replace("sf0.01", "sf0.1")
    docs, labels = (
        read_table(spark, large_sample_dir, name) for name in ("documents", "labels")
    )
    is_held_out = F.col("doc_id") % 4 == 0
    train_df = with_keyword_categories(
        sample_labelled_documents(docs, labels.where(~is_held_out))
    )
    model = train_classifier_chain(train_df, ["insult", "contempt", "toxic"])
    test_df = with_keyword_categories(
        sample_labelled_documents(docs, labels.where(is_held_out))
    )
    scored = score_toxicity(test_df, model).drop("text").toPandas()
    for category in model.links:
        y_true = scored[category].astype(bool)
        y_pred = scored[f"{category}_score"] > 0.5
        assert y_pred[y_true].mean() >= 0.9
        assert y_true[y_pred].mean() >= 0.95


def test_every_document_is_classified(spark, sample_dir, sample_documents):
    result = document_toxicity(spark, sample_dir).toPandas()
    assert sorted(result.doc_id) == [row["doc_id"] for row in sample_documents]
    assert 0.05 < result.toxic.mean() < 0.2


def test_flags_every_word_in_large_abusive_vocabulary(spark):
    # The abusive words are synthetic test data.
    rng = random.Random(2)
    abusive_words = [f"x{i:03}" for i in range(400)]
    rows = [
        (" ".join([word, *random_words(rng, 3)]), True)
        for word in abusive_words
        for _ in range(6)
    ]
    rows += [(" ".join(random_words(rng, 4)), False) for _ in range(6000)]
    model = train_classifier_chain(
        spark.createDataFrame(rows, "text string, toxic boolean"), ["toxic"]
    )
    docs = documents(spark, list(enumerate([*abusive_words, *random_words(rng, 100)])))
    flagged = score_toxicity(docs, model).where("toxic_score > 0.5").collect()
    assert len(flagged) == len(abusive_words)
    assert sorted(row.text for row in flagged) == abusive_words


def test_training_does_not_collect_word_counts_to_driver(spark):
    # The abusive words are synthetic test data.
    rng = random.Random(3)
    abusive_words = [f"x{i:03}" for i in range(1000)]
    rows = [(" ".join(rng.sample(abusive_words, 800)), True, True) for _ in range(500)]
    rows += [(" ".join(random_words(rng, 20)), False, False) for _ in range(500)]
    train_df = spark.createDataFrame(rows, "text string, insult boolean, toxic boolean")
    tracemalloc.start()
    try:
        model = train_classifier_chain(train_df, ["insult", "toxic"])
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert [len(link.columns) for link in model.links.values()] == [
        len(abusive_words)
    ] * 2
    assert peak_bytes < 500 * 800 * 12


def test_later_classifiers_use_earlier_categories_as_features(chain):
    *_, insult_weight, threat_weight, _ = chain.links["toxic"].weights
    assert insult_weight > 1 and threat_weight > 1


def test_out_of_fold_predictions_do_not_leak_labels():
    features, target = np.eye(20), np.arange(20) % 2
    assert (np.sign(fit_logistic(features, target, 0.01)) == 2 * target - 1).all()
    assert predict_out_of_fold(
        features, target, np.arange(20) % 5, 0.01
    ) == pytest.approx(0.5)


def test_edge_case_rows_and_abusive_word_at_end_of_long_text(spark, chain):
    rows = [
        (1, None),
        (2, ""),
        (3, "fine " * 400_000 + "“Smashwort!”"),
        (None, "GROBNIK"),
        (2, ""),
    ]
    docs = documents(spark, rows).withColumn("toxic_score", F.lit("stale"))
    scored = score_toxicity(docs, chain).drop("text").collect()
    assert len(scored) == 5
    assert {row.doc_id for row in scored if row.toxic_score > 0.5} == {3, None}
    assert {row.doc_id for row in scored if row.threat_score > 0.5} == {3}


def test_empty_tables(spark, chain):
    assert score_toxicity(documents(spark, []), chain).collect() == []
    empty_model = train_classifier_chain(
        documents(spark, []).withColumn("toxic", F.lit(1)), ["toxic"]
    )
    assert (
        score_toxicity(documents(spark, [(1, "text")]), empty_model).first().toxic_score
        <= 0.5
    )
