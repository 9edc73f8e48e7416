import random
from fractions import Fraction
from itertools import combinations, count, islice

import numpy as np
import pytest
from pyspark.sql import functions as F

from coursepulse.llm import near_duplicates
from coursepulse.llm.arrays import Ragged, mix64, lengths_to_offsets
from coursepulse.llm.count_tree import CountIndex, pairwise_overlaps
from coursepulse.llm.near_duplicates import (
    drop_near_duplicates,
    cluster_by_jaccard,
    near_duplicate_groups,
)
from tests.llm.corpora import documents, edited, random_words


def reference_near_duplicates(rows, width=5, percent=80):
    shingles = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - width + 1, min(len(words), 1)))
        shingles[doc_id] = {b" ".join(words[start : start + width]) for start in starts}
    links = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if not shingles[a].isdisjoint(shingles[b])
        and 100 * len(shingles[a] & shingles[b])
        >= percent * len(shingles[a] | shingles[b])
    ]
    components = {doc_id: {doc_id} for doc_id in shingles}
    degrees = dict.fromkeys(shingles, 0)
    for a, b in links:
        degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return sorted(
        (key, len(shingles[key]), min(components[key]), degrees[key])
        for key in shingles
    )


def collect_sorted_rows(df):
    return sorted(map(tuple, df.collect()))


def test_sample_documents_match_brute_force(spark, sample_dir, sample_texts):
    assert collect_sorted_rows(
        near_duplicate_groups(spark, sample_dir)
    ) == reference_near_duplicates(sample_texts)


@pytest.mark.parametrize(
    "width, percent, chunk_bytes", [(5, 80, 1 << 21), (2, 60, 50_000)]
)
def test_large_clusters_chains_and_edge_cases_match_brute_force(
    spark, width, percent, chunk_bytes
):
    rng = random.Random(width)
    original, chained, long_doc = (
        random_words(rng, 120),
        random_words(rng, 100),
        random_words(rng, 60_000),
    )
    texts = [edited(rng, original, rng.randrange(6)) for _ in range(400)]
    texts += [chained := edited(rng, chained, 1) for _ in range(40)]
    texts += [
        long_doc,
        edited(rng, long_doc, 200),
        long_doc[:12],
        long_doc[:14],
        long_doc[:15],
    ]
    texts = [" ".join(text) for text in texts]
    texts += [None, None, "", " \t\n", "a b", "A\x0bB", "b a", "É", "é", "a\xa0b"]
    texts += ["a " * 9, "a " * 5]
    rng.shuffle(texts)
    rows = [(7 * i - 500, text) for i, text in enumerate(texts)]
    docs = documents(spark, [*rows, *rows[:20], (None, "a b")])
    actual = cluster_by_jaccard(
        docs, width, percent / 100, chunk_bytes, group_bytes=100_000
    )
    expected = reference_near_duplicates(rows, width, percent)
    assert collect_sorted_rows(actual) == expected
    without_link_counts = cluster_by_jaccard(
        docs, width, percent / 100, 30_000, count_links=False
    )
    assert collect_sorted_rows(without_link_counts) == [row[:-1] for row in expected]


@pytest.fixture
def tile_rows(monkeypatch):
    """Record the number of rows sent to tiles in each join pass."""

    def links_spy(tiles, threshold, original_links=near_duplicates._links):
        row_counts.append(tiles.count())
        return original_links(tiles, threshold)

    row_counts = []
    monkeypatch.setattr(near_duplicates, "_links", links_spy)
    return row_counts


def test_large_cluster_has_bounded_tile_replication_without_link_counts(
    spark, tile_rows
):
    # Each text shares a word with exactly one other, so the texts are not collapsed as equivalent.
    original = " ".join(random_words(random.Random(1), 100))
    docs = documents(
        spark, [(key, f"{original} {key // 2} {key}") for key in range(2000)]
    )
    clusters = cluster_by_jaccard(docs, chunk_bytes=30_000, count_links=False)
    assert clusters.where("component_id = 0").count() == 2000
    assert 2000 <= sum(tile_rows) <= 4 * 2000


@pytest.mark.parametrize("count_links", [True, False])
def test_pages_from_same_template_are_compared_once(spark, tile_rows, count_links):
    rng = random.Random(3)
    unique_values = map(str, count())
    linked, unlinked, bridged = (" ".join(random_words(rng, 100)) for _ in range(3))

    def make_pages(template, n_fields):
        return [
            " ".join([template, *islice(unique_values, n_fields)]) for _ in range(200)
        ]

    # With 15 fields, pages are near-duplicates of their bare template but not of each other.
    texts = [
        *make_pages(linked, 1),
        *make_pages(linked, 2),
        *make_pages(unlinked, 15),
        *make_pages(bridged, 15),
        bridged,
    ]
    texts += texts[::7]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    actual = cluster_by_jaccard(
        documents(spark, rows), chunk_bytes=30_000, count_links=count_links
    )
    assert collect_sorted_rows(actual) == [
        row[: len(actual.columns)] for row in reference_near_duplicates(rows)
    ]
    assert sum(tile_rows) <= 20


def test_tree_prunes_candidates_without_false_negatives():
    rng = np.random.default_rng(1)
    starts = rng.integers(0, 60, 300)
    sizes = rng.integers(5, 400, 300)
    tokens = np.concatenate(
        [np.arange(start, start + size) for start, size in zip(starts, sizes)]
    )
    sets = Ragged(mix64(tokens), lengths_to_offsets(sizes))
    index = CountIndex(sets, sizes, Fraction(4, 5))
    tree = index.tree(np.arange(300), leaf_points=8)
    candidates = np.zeros((300, 300), bool)
    for left, right in index.leaf_pairs(tree, tree):
        candidates[np.ix_(left.members, right.members)] = index.survivors(
            left.members, right.members
        )
    candidates |= candidates.T

    ends = starts + sizes
    overlaps = (np.minimum.outer(ends, ends) - np.maximum.outer(starts, starts)).clip(0)
    assert (pairwise_overlaps(sets, sets) == overlaps).all()
    assert candidates[5 * overlaps >= 4 * (np.add.outer(sizes, sizes) - overlaps)].all()
    assert candidates.mean() < 0.25


def test_deduplication_keeps_one_document_per_cluster_and_preserves_schema(spark):
    rows = [
        (5, "one two"),
        (2, "One  two"),
        (3, None),
        (4, None),
        (None, "x"),
        (9, "x"),
    ]
    conflicting_cols = {
        name: F.lit(name) for name in ("group", "copies", "component_id")
    }
    docs = (
        documents(spark, rows)
        .withColumns(conflicting_cols)
        .select(*conflicting_cols, "text", "doc_id")
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert {row.doc_id for row in deduplicated.collect()} == {2, 3, 4, None, 9}


def test_empty_table(spark):
    assert cluster_by_jaccard(documents(spark, [])).isEmpty()
