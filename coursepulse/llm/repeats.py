"""Exact substring deduplication with suffix arrays: remove passages found in earlier documents.

A *window* is a substring of the minimum length that counts as a repeat. A suffix array of the whole
corpus would not fit in one task, so texts are split into segments that co-locate equal windows:

1. A window's *anchor* (minimizer) is the minimum hash of its substrings of about half its length.
   Equal windows have equal anchors, and adjacent windows usually share an anchor.
2. Anchors are counted across the corpus. Windows whose anchor occurs once cannot repeat.
3. The remaining windows are shuffled as text segments, keyed by their anchor's home block. A suffix
   array of the co-located segments finds equal windows. It compares bytes, so the result is exact.
4. Frequent anchors are salted to limit skew. The first occurrences within each salt are shuffled by
   window hash into a second suffix array, so no task receives every copy of a passage.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coursepulse.llm import fingerprints
from coursepulse.llm.arrays import (
    Ragged,
    combine_hashes,
    from_binary,
    merge_intervals,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    sliding_windows,
)
from coursepulse.llm.suffix_array import assign_substring_ids
from coursepulse.llm.tasks import read_table, to_spark_schema, rebatch_by_key

MIN_REPEAT_BYTES = 50

# Together these bound the data per shuffle key: the number of copies and the bytes of text in each.
COPIES_PER_SALT = 256
_HOME_BYTES = 2048

_SORT_BYTES = 1 << 17
_HASH_BYTES = 1 << 15

# A segment of `length` bytes that occurs at each offset in `starts` in the text of `row`. It is a
# candidate for comparison while `bytes` is set, and a confirmed repeat once `bytes` is null.
_SEGMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "row": pa.int64(),
        "starts": pa.list_(pa.int32()),
        "length": pa.int32(),
        "bytes": pa.binary(),
    }
)
_ROUTED_SCHEMA = pa.schema(
    [*_SEGMENTS_SCHEMA, ("route", pa.int64()), ("salted", pa.bool_())]
)
_SPAN_TYPE = pa.struct({"start": pa.int64(), "length": pa.int64()})
_REMOVAL_SCHEMA = pa.schema(
    {"n_bytes": pa.int64(), "removed": pa.list_(_SPAN_TYPE), "kept": pa.binary()}
)


def remove_repeated_spans(
    docs: DataFrame,
    min_bytes: int = MIN_REPEAT_BYTES,
    whole_characters: bool = False,
    copies_per_salt: int = COPIES_PER_SALT,
    group_bytes: int = fingerprints.GROUP_BYTES,
) -> DataFrame:
    """Remove every substring of `min_bytes` that also occurs in a document with a smaller `doc_id`.

    Returns each row with `text` replaced by `n_bytes`, `removed` (the maximal spans of removed
    bytes, each a zero-based `start` and a `length`) and `kept` (the remaining bytes). Existing
    columns with these names are overwritten. Substrings are matched against the original input and
    never cross documents. With `whole_characters`, spans expand to UTF-8 character boundaries.

    Null text is treated as empty. Rows with the same id are not deduplicated against each other,
    and rows with a null id are excluded from matching. The last two arguments only affect task size.
    """
    metadata_cols = [
        name
        for name in docs.columns
        if name.lower() not in ("doc_id", "text", *_REMOVAL_SCHEMA.names)
    ]
    aliases = {f"carried_{i}": name for i, name in enumerate(metadata_cols)}
    num_groups = fingerprints.estimate_text_groups(docs, group_bytes)
    group_key = F.pmod("row", F.lit(num_groups))
    texts = docs.select(
        F.col("doc_id").cast("long"),
        "text",
        F.xxhash64("doc_id", "text").alias("row"),
        *[F.col(f"`{name}`").alias(alias) for alias, name in aliases.items()],
    ).withColumn("group", group_key)

    candidates = fingerprints.with_corpus_counts(
        texts,
        num_groups,
        partial(_extract_anchor_occurrences, min_bytes),
        partial(_build_candidate_segments, min_bytes, copies_per_salt),
        _ROUTED_SCHEMA,
    )
    first_pass = _compare_by_route(candidates, min_bytes)
    route = F.when(F.isnull("bytes"), F.col("row")).otherwise(F.xxhash64("bytes"))
    rerouted = first_pass.withColumns({"route": route, "salted": F.lit(False)})
    repeats = _compare_by_route(rerouted, min_bytes).select(
        "row", "starts", "length", group_key.alias("group")
    )

    def remove_group_spans(rows: pa.Table, group_repeats: pa.Table) -> pa.Table:
        columns = [
            *rows.select(passthrough_cols).columns,
            *_remove_spans(rows, group_repeats, whole_characters).columns,
        ]
        return pa.table(columns, names=[*passthrough_cols, *_REMOVAL_SCHEMA.names])

    passthrough_cols = ["doc_id", *aliases]
    schema = StructType(
        [*texts.select(passthrough_cols).schema, *to_spark_schema(_REMOVAL_SCHEMA)]
    )
    result = (
        texts.groupBy("group")
        .cogroup(repeats.groupBy("group"))
        .applyInArrow(remove_group_spans, schema)
    )
    return result.toDF("doc_id", *metadata_cols, *_REMOVAL_SCHEMA.names)


def remove_repeats(docs: DataFrame, min_bytes: int = MIN_REPEAT_BYTES) -> DataFrame:
    """Remove repeated passages, and drop documents that consist entirely of repeats.

    Other columns are unchanged, except that `n_chars` is recomputed if present.
    """
    metadata = F.struct(
        F.col("doc_id"), *[docs[f"`{name}`"] for name in _metadata_columns(docs)]
    )
    deduplicated = remove_repeated_spans(
        docs.select("doc_id", "text", metadata.alias("others")), min_bytes, True
    )
    retained = deduplicated.where((F.col("n_bytes") == 0) | (F.length("kept") > 0))
    result = retained.select("others.*", F.col("kept").cast("string").alias("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        result = result.withColumn("n_chars", length)
    return result.select(*[f"`{name}`" for name in docs.columns])


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document repeats earlier ones, with a SHA-256 of the remainder."""
    deduplicated = remove_repeated_spans(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def _metadata_columns(docs: DataFrame) -> list[str]:
    return [name for name in docs.columns if name.lower() not in ("doc_id", "text")]


class _AnchorRuns(NamedTuple):
    """Runs of windows that share an anchor, with offsets into a group's concatenated texts."""

    starts: np.ndarray
    counts: np.ndarray
    anchors: np.ndarray


def _filter_and_sort_rows(rows: pa.Table) -> pa.Table:
    """Drop rows with a null `doc_id` and sort the rest so that task retries are deterministic."""
    rows = rows.select(["doc_id", "row", "text"])
    return rows.filter(rows["doc_id"].is_valid()).sort_by("row")


def _compute_anchors(data: np.ndarray, length: int) -> np.ndarray:
    """Return the anchor of every full window in `data`."""
    ngram_size = length // 2 + 1
    num_ngrams = len(data) - ngram_size + 1
    lane_hashes = mix64(sliding_windows(data, "<u8") & (256 ** min(ngram_size, 8) - 1))
    hashes = lane_hashes[:num_ngrams]
    for offset in range(8, ngram_size, 8):
        hashes = combine_hashes(
            hashes, lane_hashes[min(offset, ngram_size - 8) :][:num_ngrams]
        )
    covered = 1
    ngrams_per_window = length - ngram_size + 1
    while covered < ngrams_per_window:
        step = min(covered, ngrams_per_window - covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered = covered + step
    return hashes


def _find_anchor_runs(texts: Ragged, length: int) -> _AnchorRuns:
    start_limits = np.maximum(texts.offsets[1:] - length + 1, texts.offsets[:-1])
    num_windows = max(len(texts.values) - length + 1, 0)
    is_run_start = np.zeros(len(texts.values) + 1, bool)
    is_run_start[texts.offsets] = is_run_start[start_limits] = True
    run_anchors = [np.empty(0, np.uint64)]
    prev_anchor = np.zeros(1, np.uint64)
    for chunk_start in range(0, num_windows, _HASH_BYTES):
        anchors = _compute_anchors(
            texts.values[chunk_start : chunk_start + _HASH_BYTES + length - 1], length
        )
        chunk_mask = is_run_start[chunk_start : chunk_start + len(anchors)]
        chunk_mask |= anchors != np.concatenate([prev_anchor, anchors[:-1]])
        run_anchors.append(anchors[chunk_mask])
        prev_anchor = anchors[-1:]
    starts = np.flatnonzero(is_run_start[:num_windows])
    counts = np.diff(starts, append=num_windows)

    # Periodic text keeps the same anchor indefinitely. Split long runs so they count as many copies.
    num_splits = np.where(
        starts < start_limits[texts.rows_at(starts)], -(-counts // length), 0
    )
    run_idx = np.repeat(np.arange(len(starts)), num_splits)
    split_offsets = length * concat_ranges(np.zeros_like(num_splits), num_splits)
    anchors = mix64(np.concatenate(run_anchors)[run_idx])
    return _AnchorRuns(
        starts[run_idx] + split_offsets,
        np.minimum(counts[run_idx] - split_offsets, length),
        anchors,
    )


def _extract_anchor_occurrences(
    length: int, rows: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    runs = _find_anchor_runs(from_binary(_filter_and_sort_rows(rows)["text"]), length)
    return runs.anchors, runs.starts // _HOME_BYTES


def _build_candidate_segments(
    length: int, copies_per_salt: int, rows: pa.Table, look_up: fingerprints.Lookup
) -> pa.Table:
    """Build segments from windows that may repeat, merging adjacent windows with the same route."""
    rows = _filter_and_sort_rows(rows)
    texts = from_binary(rows["text"])
    runs = _find_anchor_runs(texts, length)
    frequencies, home_blocks = look_up(runs.anchors)
    starts, counts, frequencies, home_blocks = (
        column[frequencies > 1]
        for column in (runs.starts, runs.counts, frequencies, home_blocks)
    )
    row_idx = texts.rows_at(starts)

    # Round up to a power of two so adjacent anchors with slightly different counts get the same salt.
    num_salts = (
        2 ** np.ceil(np.log2(np.maximum(frequencies / copies_per_salt, 1)))
    ).astype(np.uint64)
    block_keys = (
        rows["row"].to_numpy()[row_idx]
        + (starts - texts.offsets[row_idx]) // _HOME_BYTES
    )
    routes = combine_hashes(mix64(home_blocks), mix64(block_keys) % num_salts).view(
        np.int64
    )

    window_offsets = lengths_to_offsets(counts)
    segment_offsets = run_offsets(
        routes, num_salts > 1, row_idx, starts - window_offsets[:-1]
    )
    first_runs = segment_offsets[:-1]
    sizes = np.diff(window_offsets[segment_offsets]) + length - 1
    row_idx, starts = row_idx[first_runs], starts[first_runs]
    columns = [
        rows["doc_id"].take(row_idx),
        rows["row"].take(row_idx),
        Ragged(starts - texts.offsets[row_idx], np.arange(len(row_idx) + 1)).to_lists(),
        sizes,
        [
            texts.values[start : start + size].tobytes()
            for start, size in zip(starts, sizes)
        ],
        routes[first_runs],
        num_salts[first_runs] > 1,
    ]
    return pa.table(columns, schema=_ROUTED_SCHEMA)


def _compare_by_route(segments: DataFrame, length: int) -> DataFrame:
    """Repartition segments by route and compare the candidates. Confirmed repeats pass through."""

    def compare_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in rebatch_by_key(batches, ["route"], _SORT_BYTES):
            yield from rows.filter(rows["bytes"].is_null()).select(
                _SEGMENTS_SCHEMA.names
            ).to_batches()
            yield from _compare_segments(rows.filter(rows["bytes"].is_valid()), length)

    # Duplicates compress well in the shuffle, so AQE would coalesce this stage into too few tasks.
    num_partitions = int(segments.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = segments.repartition(num_partitions, "route").sortWithinPartitions(
        "route"
    )
    return partitioned.mapInArrow(compare_partition, to_spark_schema(_SEGMENTS_SCHEMA))


class _Windows(NamedTuple):
    """Each window's segment index, offset in that segment, buffer position and substring id."""

    piece: np.ndarray
    offset: np.ndarray
    position: np.ndarray
    string: np.ndarray

    def take(self, selection: np.ndarray) -> "_Windows":
        return _Windows(*[column[selection] for column in self])


def _compare_segments(segments: pa.Table, length: int) -> Iterator[pa.RecordBatch]:
    """Yield the confirmed repeats, then the unresolved windows of salted segments.

    Segments with identical bytes are added to the suffix array only once.
    """
    encoded = segments["bytes"].combine_chunks().dictionary_encode()
    distinct = from_binary(encoded.dictionary)
    dict_idx = encoded.indices.to_numpy()
    counts = distinct.lengths[dict_idx] - length + 1
    segment_idx = np.repeat(np.arange(len(segments)), counts)
    offset = concat_ranges(np.zeros_like(counts), counts)
    position = distinct.offsets[dict_idx][segment_idx] + offset
    windows = _Windows(
        segment_idx,
        offset,
        position,
        assign_substring_ids(distinct.values, length)[position],
    )

    doc_id = segments["doc_id"].to_numpy()[segment_idx]
    min_doc_id = np.full(len(distinct.values), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_id, windows.string, doc_id)
    is_repeat = min_doc_id[windows.string] < doc_id
    is_unresolved = segments["salted"].to_numpy()[segment_idx] & ~is_repeat
    yield _to_repeat_segments(segments, windows.take(is_repeat), length)
    yield _to_candidate_segments(
        segments, windows.take(is_unresolved), distinct.values, length
    )


def _to_repeat_segments(
    segments: pa.Table, windows: _Windows, length: int
) -> pa.RecordBatch:
    """Merge each run of adjacent repeated windows into one segment."""
    runs = run_offsets(windows.piece, windows.offset - np.arange(len(windows.offset)))
    first_windows = windows.take(runs[:-1])
    starts = _starts(segments).take(first_windows.piece)
    shifted_starts = Ragged(
        starts.values + np.repeat(first_windows.offset, starts.lengths), starts.offsets
    )
    sizes = np.diff(runs) + length - 1
    return _build_segment_batch(
        segments, first_windows.piece, shifted_starts, sizes, [None] * len(sizes)
    )


def _to_candidate_segments(
    segments: pa.Table, windows: _Windows, data: np.ndarray, length: int
) -> pa.RecordBatch:
    """Build one segment per (substring, text) pair, listing all its start offsets in that text."""
    row_keys = segments["row"].to_numpy()[windows.piece]
    order = np.lexsort((row_keys, windows.string))
    windows = windows.take(order)
    group_offsets = run_offsets(windows.string, row_keys[order])
    first_windows = windows.take(group_offsets[:-1])
    # Salted segments come directly from the source text, so each has exactly one start offset.
    starts = Ragged(
        _starts(segments).take(windows.piece).values + windows.offset, group_offsets
    )
    sizes = np.full(len(first_windows.piece), length)
    texts = Ragged(
        data[concat_ranges(first_windows.position, sizes)], lengths_to_offsets(sizes)
    )
    return _build_segment_batch(
        segments, first_windows.piece, starts, sizes, texts.to_binary()
    )


def _starts(segments: pa.Table) -> Ragged:
    lengths = pc.list_value_length(segments["starts"]).to_numpy()
    return Ragged(
        pc.list_flatten(segments["starts"]).to_numpy(), lengths_to_offsets(lengths)
    )


def _build_segment_batch(
    segments: pa.Table,
    segment_idx: np.ndarray,
    starts: Ragged,
    lengths: np.ndarray,
    texts: Iterable,
) -> pa.RecordBatch:
    key_columns = [segments[name].to_numpy()[segment_idx] for name in ("doc_id", "row")]
    return pa.record_batch(
        [*key_columns, starts.to_lists(), lengths, texts], schema=_SEGMENTS_SCHEMA
    )


def _remove_spans(
    rows: pa.Table, repeats: pa.Table, whole_characters: bool
) -> pa.Table:
    """Merge a group's repeats into spans and remove those spans from its texts."""
    texts = from_binary(rows["text"])
    repeats = repeats.sort_by("row")
    starts = _starts(repeats)
    row_keys = np.repeat(repeats["row"].to_numpy(), starts.lengths)
    left, right = (
        np.searchsorted(row_keys, rows["row"], side) for side in ("left", "right")
    )
    match_idx = concat_ranges(left, right - left)
    row_idx = np.repeat(np.arange(len(rows)), right - left)
    span_starts = texts.offsets[row_idx] + starts.values[match_idx]
    span_ends = (
        span_starts + np.repeat(repeats["length"].to_numpy(), starts.lengths)[match_idx]
    )
    if whole_characters:
        is_continuation = np.append(texts.values & 0xC0 == 0x80, False)
        is_continuation[texts.offsets] = False
        for _ in range(3):
            span_starts = span_starts - is_continuation[span_starts]
            span_ends = span_ends + is_continuation[span_ends]

    # Shift each text by its row index so that spans of adjacent texts are not merged.
    span_starts, span_ends = merge_intervals(span_starts + row_idx, span_ends + row_idx)
    shifted_offsets = texts.offsets + np.arange(len(texts.offsets))
    row_idx = np.searchsorted(shifted_offsets, span_starts, side="right") - 1
    spans = pa.StructArray.from_arrays(
        [span_starts - shifted_offsets[row_idx], span_ends - span_starts],
        fields=_SPAN_TYPE.fields,
    )
    removed = pa.ListArray.from_arrays(
        np.searchsorted(span_starts, shifted_offsets).astype(np.int32), spans
    )

    coverage_delta = np.zeros(len(texts.values) + 1, np.int8)
    coverage_delta[span_starts - row_idx] += 1
    coverage_delta[span_ends - row_idx] -= 1
    kept_offsets = (
        texts.offsets - lengths_to_offsets(span_ends - span_starts)[removed.offsets]
    )
    kept = Ragged(
        texts.values[np.cumsum(coverage_delta[:-1], dtype=np.int8) == 0], kept_offsets
    )
    return pa.table([texts.lengths, removed, kept.to_binary()], schema=_REMOVAL_SCHEMA)
