"""Count fingerprints across a corpus and look up which of each text's fingerprints are duplicated.

A corpus has a fingerprint every few bytes, too many to store one per row. Texts are therefore
hash-partitioned into groups of a few megabytes, and fingerprints into the same number of buckets.
Each group emits one row per bucket with arrays of its distinct fingerprints, and each bucket
returns corpus counts for the duplicated ones. Even a hot fingerprint shared by a third of all
texts thus adds only one entry per group to its bucket.

Each count comes with a *home*: a canonical occurrence of the fingerprint that is the same for all
groups. Fingerprints from one passage usually share a home, so shuffling copies of a passage by
their fingerprints' homes co-locates them without splitting the passage.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursepulse.llm.arrays import Ragged, run_offsets
from coursepulse.llm.tasks import MEGABYTE, estimate_group_count, to_spark_schema

GROUP_BYTES = 4 * MEGABYTE

# Maps a group's rows to uniformly distributed 64-bit fingerprints and each one's location index
# within the group. Locations must not depend on row order, which can change on a task retry.
Extractor = Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]

# Maps fingerprints to their corpus counts and, for duplicates, their canonical locations (homes).
Lookup = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]

_BUCKET_FIELDS = {
    "group": pa.int64(),
    "bucket": pa.int64(),
    "codes": pa.list_(pa.int32()),
    "counts": pa.list_(pa.int32()),
}
_OCCURRENCES_SCHEMA = pa.schema(_BUCKET_FIELDS | {"places": pa.list_(pa.int16())})
_CORPUS_COUNTS_SCHEMA = pa.schema(_BUCKET_FIELDS | {"homes": pa.list_(pa.int64())})


def estimate_text_groups(docs: DataFrame, group_bytes: int) -> int:
    """Estimate the number of text groups, with at least one per core even for a small corpus."""
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    return max(
        parallelism, estimate_group_count(docs, F.octet_length("text"), group_bytes)
    )


def with_corpus_counts(
    texts: DataFrame,
    num_groups: int,
    extract_fn: Extractor,
    transform_fn: Callable[[pa.Table, Lookup], pa.Table],
    schema: pa.Schema,
) -> DataFrame:
    """Count fingerprints across all texts, then call `transform_fn` with each `group` and a lookup.

    Both passes reuse the same shuffle of the texts. Fingerprints are keyed by bucket plus 32 more
    bits, so hash collisions can occasionally cause an overcount, but never an undercount.
    """

    def count_occurrences(rows: pa.Table) -> pa.Table:
        fingerprints, locations = extract_fn(rows)
        return _sightings(
            rows["group"][0].as_py(), _keys(fingerprints, num_groups), locations
        )

    def transform_group(rows: pa.Table, corpus_counts: pa.Table) -> pa.Table:
        return transform_fn(
            rows,
            lambda fingerprints: _lookup_counts(
                _keys(fingerprints, num_groups), corpus_counts
            ),
        )

    occurrences = texts.groupBy("group").applyInArrow(
        count_occurrences, to_spark_schema(_OCCURRENCES_SCHEMA)
    )
    corpus_counts = occurrences.groupBy("bucket").applyInArrow(
        _aggregate_occurrences, to_spark_schema(_CORPUS_COUNTS_SCHEMA)
    )
    cogrouped = texts.groupBy("group").cogroup(corpus_counts.groupBy("group"))
    return cogrouped.applyInArrow(transform_group, to_spark_schema(schema))


def _keys(fingerprints: np.ndarray, num_buckets: int) -> np.ndarray:
    """Build 64-bit keys with the bucket in the high 32 bits and a hash code in the low 32 bits."""
    return ((fingerprints >> 32) % num_buckets << 32 | fingerprints & 0xFFFFFFFF).view(
        np.int64
    )


def _sightings(group_id: int, keys: np.ndarray, locations: np.ndarray) -> pa.Table:
    order = np.argsort(keys)
    offsets = run_offsets(keys[order])
    unique_keys = keys[order[offsets[:-1]]]
    first_locations = np.minimum.reduceat(locations[order], offsets[:-1])
    entries = (
        unique_keys.astype(np.int32),
        np.diff(offsets),
        first_locations.astype(np.int16),
    )
    return _pack_by_bucket(
        np.full(len(unique_keys), group_id),
        unique_keys >> 32,
        entries,
        _OCCURRENCES_SCHEMA,
    )


def _aggregate_occurrences(sightings: pa.Table) -> pa.Table:
    group_ids = _repeat_per_entry(sightings, "group")
    bucket_ids = _repeat_per_entry(sightings, "bucket")
    codes = _flatten_entries(sightings, "codes")
    unique_codes, code_indices = np.unique(codes, return_inverse=True)
    totals = np.bincount(code_indices, _flatten_entries(sightings, "counts")).clip(
        max=2**31 - 1
    )
    canonical_locations = np.full(len(unique_codes), np.iinfo(np.int64).max)
    np.minimum.at(
        canonical_locations,
        code_indices,
        _flatten_entries(sightings, "places").astype(np.int64) << 32 | group_ids,
    )

    is_duplicate = totals[code_indices] > 1
    entries = (
        codes[is_duplicate],
        totals[code_indices[is_duplicate]].astype(np.int32),
        canonical_locations[code_indices[is_duplicate]],
    )
    return _pack_by_bucket(
        group_ids[is_duplicate],
        bucket_ids[is_duplicate],
        entries,
        _CORPUS_COUNTS_SCHEMA,
    )


def _lookup_counts(
    keys: np.ndarray, corpus_counts: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    duplicate_keys = _repeat_per_entry(
        corpus_counts, "bucket"
    ) << 32 | _flatten_entries(corpus_counts, "codes").view(np.uint32)
    positions = pc.index_in(keys, pa.array(duplicate_keys)).fill_null(-1).to_numpy()
    counts = _flatten_entries(corpus_counts, "counts")
    canonical_locations = _flatten_entries(corpus_counts, "homes")
    return np.append(counts, 1)[positions], np.append(canonical_locations, 0)[positions]


def _pack_by_bucket(
    group_ids: np.ndarray,
    bucket_ids: np.ndarray,
    entries: tuple[np.ndarray, ...],
    schema: pa.Schema,
) -> pa.Table:
    """Pack each run of entries with the same group and bucket into one row of list columns."""
    offsets = run_offsets(group_ids, bucket_ids)
    list_columns = [Ragged(values, offsets).to_lists() for values in entries]
    return pa.table(
        [group_ids[offsets[:-1]], bucket_ids[offsets[:-1]], *list_columns],
        schema=schema,
    )


def _flatten_entries(table: pa.Table, column: str) -> np.ndarray:
    return pc.list_flatten(table[column]).to_numpy()


def _repeat_per_entry(table: pa.Table, column: str) -> np.ndarray:
    return np.repeat(
        table[column].to_numpy(), pc.list_value_length(table["codes"]).to_numpy()
    )
