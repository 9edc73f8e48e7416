"""Detect benchmark items in training documents, including edited or paraphrased copies.

Detection uses seed-and-extend matching. A *seed* is an item n-gram that is too rare to occur by
chance, based on the corpus frequencies of its words. The n-gram's own frequency is unsuitable
because a widely leaked item makes its n-grams common. The passage around a document's seed hits is
then aligned with every item containing those seeds. Only an item's *instruction* is excluded from
seeding: short template text that many items share and that covers a limited fraction of the item.

The benchmark is broadcast in size-bounded partitions, so the corpus is scanned but never shuffled.
"""

import math
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.llm.alignment import MATCH, Alignment, align
from coursepulse.llm.arrays import (
    Ragged,
    combine_hashes,
    find,
    merge_intervals,
    concat_ranges,
    run_offsets,
)
from coursepulse.llm.tasks import (
    MEGABYTE,
    estimate_group_count,
    read_table,
    to_spark_schema,
    iter_text_batches,
    sanitize_text,
    exclude_documents,
)
from coursepulse.llm.words import tokenize_alphanumeric
from coursepulse.operators.groups import with_group_aggregates
from coursepulse.sources.folders import checkpoint_to_shared_storage

SEED_WORDS = range(3, 9)
TEMPLATE_ITEMS = 32
PART_BYTES = 8 * MEGABYTE

# Shared text that reaches this fraction of an item, or this word count, is content, not instruction.
CONTENT_SHARE, CONTENT_WORDS = 0.6, 50

# Smoothing term added to the corpus word count; otherwise every word in a tiny corpus looks common.
_PRIOR_WORDS = 100_000

_WORD_COUNTS_SCHEMA = pa.schema({"word": pa.int64(), "count": pa.int64()})
_NGRAM_COUNTS_SCHEMA = pa.schema(
    {"part": pa.int64(), "gram": pa.int64(), "items": pa.int64()}
)
_ALIGNMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "item_id": pa.int64(),
        "score": pa.int64(),
        "similarity": pa.float64(),
        "first_word": pa.int64(),
        "n_words": pa.int64(),
    }
)


class SeedIndex:
    """Index of the shortest sufficiently rare n-gram starting at each position of each item.

    N-grams of the maximum `SEED_WORDS` length always qualify. `word_bits` is the surprisal of each
    item word. `ngram_frequencies` holds the item count (`spread`) of each frequent benchmark `gram`.
    """

    def __init__(
        self,
        items: Ragged,
        word_bits: np.ndarray,
        min_bits: float,
        ngram_frequencies: pa.Table,
        template_items: int,
    ):
        self.items = items
        cumulative_bits = np.append(0, np.cumsum(word_bits))
        item_ends = np.repeat(items.offsets[1:], items.lengths)
        pending_starts = np.arange(len(items.values))
        seeds = []
        for length, ngrams in _hash_ngrams(items.values):
            pending_starts = pending_starts[
                pending_starts + length <= item_ends[pending_starts]
            ]
            bits = (
                cumulative_bits[pending_starts + length]
                - cumulative_bits[pending_starts]
            )
            is_rare = (bits >= min_bits) | (length == SEED_WORDS[-1])
            rare_starts = pending_starts[is_rare]
            seeds.append(
                (ngrams[rare_starts], rare_starts, np.full(len(rare_starts), length))
            )
            pending_starts = pending_starts[~is_rare]
        hashes, starts, lengths = map(np.concatenate, zip(*seeds))
        frequencies = ngram_frequencies["spread"].take(
            pc.index_in(hashes.view(np.int64), ngram_frequencies["gram"])
        )
        is_instruction = _is_instruction(
            items, starts, lengths, frequencies.fill_null(1).to_numpy(), template_items
        )
        order = np.lexsort((starts, hashes))
        order = order[~is_instruction[order]]
        offsets = run_offsets(hashes[order])
        self._hashes = hashes[order[offsets[:-1]]]
        self._starts = Ragged(starts[order], offsets)

        # Prefilter on the hash prefix so that nearly all corpus n-grams skip the index search.
        bits = min(24, math.ceil(math.log2(len(order) + 1)) + 7)
        self._shift = 64 - bits
        self._may_be_seed = np.zeros(1 << bits, bool)
        self._may_be_seed[self._hashes >> self._shift] = True

    def passages(
        self, texts: Ragged
    ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Yield each text and item pair sharing a seed, with its candidate passages' starts and ends.

        A passage extends twice as far from a seed as the item does, to allow for inserted words.
        """
        positions, seed_ids = self._hits(texts.values)
        text_indices = texts.rows_at(positions)
        for text_idx, hits in _group_positions(text_indices, seed_ids):
            positions_by_seed = Ragged(
                positions[hits] - texts.offsets[text_idx], run_offsets(seed_ids[hits])
            )
            starts = self._starts.take(seed_ids[hits[positions_by_seed.offsets[:-1]]])
            seed_rows = starts.row_numbers()
            # Pair hits with one item at a time, since a seed can have both many hits and many items.
            for item_idx, start_indices in _group_positions(
                self.items.rows_at(starts.values), starts.values
            ):
                hit_positions = positions_by_seed.take(seed_rows[start_indices])
                seed_starts = np.repeat(
                    starts.values[start_indices], hit_positions.lengths
                )
                passage_starts = np.maximum(
                    hit_positions.values
                    - 2 * (seed_starts - self.items.offsets[item_idx]),
                    0,
                )
                passage_ends = hit_positions.values + 2 * (
                    self.items.offsets[item_idx + 1] - seed_starts
                )
                yield text_idx, item_idx, *merge_intervals(passage_starts, passage_ends)

    def _hits(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position of each seed hit and the index of the matching seed."""
        hits = []
        for _, ngrams in _hash_ngrams(words):
            positions = np.flatnonzero(
                self._may_be_seed[(ngrams >> self._shift).view(np.int64)]
            )
            is_seed, seed_ids = find(self._hashes, ngrams[positions])
            hits.append((positions[is_seed], seed_ids))
        return tuple(map(np.concatenate, zip(*hits)))


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_similarity: float = 0.5,
    min_score: int = 13 * MATCH,
    min_seed_bits: float = 28,
    template_items: int = TEMPLATE_ITEMS,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Return the best alignment for each matching (`doc_id`, `item_id`) pair.

    Each row has the alignment's `score`, `similarity` (score relative to a verbatim copy) and span
    in the document (zero-based `first_word`, `n_words`). Meeting either `min_similarity` or
    `min_score` is enough, so a long excerpt of a longer item also matches. Case and punctuation
    are ignored.

    Text shared by at least `template_items` items across the benchmark is treated as an instruction
    in items where it covers fewer than `CONTENT_WORDS` words and less than `CONTENT_SHARE`. An
    instruction alone is not contamination, but it adds to the score of an item matched on other
    words. Any other shared text, such as a reading passage or the body of near-duplicates, matches
    every item that contains it.

    Null texts never match, nor do items that are too short or too generic to have a seed.
    Duplicate rows produce duplicate results, and null ids are passed through.
    """
    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    items = benchmark.select(
        F.col("item_id").cast("long"), sanitize_text().alias("text")
    ).distinct()
    num_partitions = estimate_group_count(items, F.octet_length("text"), part_bytes)
    items = items.withColumn(
        "part", F.pmod(F.xxhash64("item_id", "text"), F.lit(num_partitions))
    )
    ngram_frequencies = checkpoint_to_shared_storage(
        _count_items_per_ngram(items).where(2 * F.col("spread") >= template_items)
    )
    is_contaminated = (F.col("similarity") >= min_similarity) | (
        F.col("score") >= min_score
    )

    matches = []
    for partition_id in range(num_partitions):
        partition_items, partition_frequencies = (
            df.where(F.col("part") == partition_id).toArrow()
            for df in (items, ngram_frequencies)
        )
        words = tokenize_alphanumeric(partition_items["text"])
        word_bits = _compute_surprisal(texts, words.values)
        index = SeedIndex(
            words, word_bits, min_seed_bits, partition_frequencies, template_items
        )
        align_fn = partial(
            _align_batches, index, partition_items["item_id"].to_pylist()
        )
        alignments = texts.mapInArrow(align_fn, to_spark_schema(_ALIGNMENTS_SCHEMA))
        matches.append(checkpoint_to_shared_storage(alignments.where(is_contaminated)))
    return reduce(DataFrame.union, matches)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop the documents flagged by `find_contamination`. Rows with a null id are kept."""
    return exclude_documents(docs, find_contamination(docs, benchmark))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched item count and best-aligned item."""
    docs = read_table(spark, data_dir, "documents")
    matches = find_contamination(docs, read_table(spark, data_dir, "benchmark"))
    best_match = F.max(
        F.struct("similarity", "score", "item_id", "first_word", "n_words")
    )
    doc_summary = matches.groupBy("doc_id").agg(
        F.count_distinct("item_id").alias("n_items"), best_match.alias("best")
    )
    return (
        docs.select("doc_id")
        .join(doc_summary, "doc_id", "left")
        .select(
            "doc_id",
            F.isnotnull("best").alias("contaminated"),
            F.coalesce("n_items", F.lit(0)).alias("n_items"),
            F.coalesce("best.similarity", F.lit(0.0)).alias("similarity"),
            "best.item_id",
            "best.first_word",
            "best.n_words",
        )
    )


def _hash_ngrams(words: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each seed length with the hashes of all n-grams of that length, by start position."""
    ngrams = words
    for length in range(2, SEED_WORDS.stop):
        ngrams = combine_hashes(ngrams[:-1], words[length - 1 :])
        if length in SEED_WORDS:
            yield length, ngrams


def _group_positions(
    keys: np.ndarray, order_by: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Iterate over the distinct keys and their positions, sorted by `order_by` within each key."""
    order = np.lexsort((order_by, keys))
    offsets = run_offsets(keys[order])
    return zip(keys[order[offsets[:-1]]], np.split(order, offsets[1:-1]))


def _count_items_per_ngram(items: DataFrame) -> DataFrame:
    """For each (`part`, `gram`) pair, count the items containing the n-gram across all partitions."""

    def count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = tokenize_alphanumeric(batch["text"])
            item_indices = words.row_numbers()
            for length, ngrams in _hash_ngrams(words.values):
                valid_starts = np.flatnonzero(
                    item_indices[: len(ngrams)] == item_indices[length - 1 :]
                )
                columns = [
                    batch["part"].take(item_indices[valid_starts]),
                    ngrams[valid_starts].view(np.int64),
                ]
                occurrences = pa.table(
                    [*columns, item_indices[valid_starts]], ["part", "gram", "item"]
                )
                counts = occurrences.group_by(["part", "gram"]).aggregate(
                    [("item", "count_distinct")]
                )
                yield from counts.rename_columns(
                    _NGRAM_COUNTS_SCHEMA.names
                ).to_batches()

    partial_counts = items.mapInArrow(
        count_ngrams, to_spark_schema(_NGRAM_COUNTS_SCHEMA)
    )
    counts = checkpoint_to_shared_storage(
        partial_counts.groupBy("part", "gram").agg(F.sum("items").alias("items"))
    )
    return with_group_aggregates(counts, ["gram"], spread=F.sum("items")).drop("items")


def _is_instruction(
    items: Ragged,
    starts: np.ndarray,
    lengths: np.ndarray,
    frequencies: np.ndarray,
    template_items: int,
) -> np.ndarray:
    """Return a mask of the instruction n-grams. An item's least frequent n-grams are never flagged.

    Frequency is the number of items containing an n-gram. An n-gram's shared text is everything in
    its item that is at least half as frequent. This keeps the body of near-duplicates together,
    and separate from an instruction that they share with many more items.
    """
    item_indices = items.rows_at(starts)
    max_frequency_per_word = np.zeros(len(items.values), np.int64)
    np.maximum.at(
        max_frequency_per_word,
        concat_ranges(starts, lengths),
        np.repeat(frequencies, lengths),
    )
    stride = frequencies.max(initial=0) + 1
    sorted_keys = np.sort(items.row_numbers() * stride + max_frequency_per_word)
    shared_word_counts = items.offsets[item_indices + 1] - np.searchsorted(
        sorted_keys, item_indices * stride + (frequencies + 1) // 2
    )
    is_short = (shared_word_counts < CONTENT_WORDS) & (
        shared_word_counts < CONTENT_SHARE * items.lengths[item_indices]
    )
    min_frequency_per_item = np.full(len(items.lengths), stride)
    np.minimum.at(min_frequency_per_item, item_indices, frequencies)
    return (
        is_short
        & (frequencies >= template_items)
        & (frequencies > min_frequency_per_item[item_indices])
    )


def _compute_surprisal(texts: DataFrame, words: np.ndarray) -> np.ndarray:
    """Return each word's surprisal in bits, based on its corpus frequency."""
    vocabulary, word_ids = np.unique(words, return_inverse=True)

    def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Count words by vocabulary index; out-of-vocabulary words share one extra index."""
        counts = np.zeros(len(vocabulary) + 1, np.int64)
        for batch in batches:
            word_chunks = [
                tokenize_alphanumeric(chunk).values
                for chunk in iter_text_batches(batch["text"], MEGABYTE // 4)
            ]
            batch_word_ids = pc.index_in(
                pa.chunked_array(word_chunks), pa.array(vocabulary)
            )
            counts += np.bincount(
                batch_word_ids.fill_null(len(vocabulary)), minlength=len(counts)
            )
        yield pa.record_batch(
            [np.flatnonzero(counts), counts[counts > 0]], schema=_WORD_COUNTS_SCHEMA
        )

    partial_counts = texts.select("text").mapInArrow(
        count_words, to_spark_schema(_WORD_COUNTS_SCHEMA)
    )
    totals = partial_counts.groupBy("word").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(len(vocabulary) + 1)
    counts[totals["word"].to_numpy()] += totals["count"].to_numpy()
    return np.log2((counts.sum() + _PRIOR_WORDS) / (counts[word_ids] + 1))


def _align(item: np.ndarray, passage: np.ndarray) -> Alignment:
    """Align an item with a passage.

    Items that differ only in words absent from the passage share one cached alignment.
    """
    vocabulary, encoded_passage = np.unique(passage, return_inverse=True)
    in_vocabulary, word_ids = find(vocabulary, item)
    encoded_item = np.full(len(item), -1, np.intp)
    encoded_item[in_vocabulary] = word_ids
    return _align_encoded(encoded_item.tobytes(), encoded_passage.tobytes())


@lru_cache(maxsize=32)
def _align_encoded(item: bytes, passage: bytes) -> Alignment:
    return align(np.frombuffer(item, np.intp), np.frombuffer(passage, np.intp))


def _align_batches(
    index: SeedIndex, item_ids: list[int], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        doc_ids = batch["doc_id"].to_pylist()
        row_offset = 0
        rows = []
        for chunk in iter_text_batches(batch["text"], MEGABYTE // 4):
            texts = tokenize_alphanumeric(chunk)
            for text_idx, item_idx, starts, ends in index.passages(texts):
                item_words, doc_words = index.items.row(item_idx), texts.row(text_idx)
                alignments = [
                    (_align(item_words, doc_words[start:end]), start)
                    for start, end in zip(starts, ends)
                ]
                best, start = max(alignments, key=lambda pair: pair[0].score)
                similarity = best.score / (MATCH * len(item_words))
                span = start + best.start, best.end - best.start
                rows.append(
                    (
                        doc_ids[row_offset + text_idx],
                        item_ids[item_idx],
                        best.score,
                        similarity,
                        *span,
                    )
                )
            row_offset += len(chunk)
        if rows:
            yield pa.record_batch(list(zip(*rows)), schema=_ALIGNMENTS_SCHEMA)
