import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from coursepulse.llm.arrays import lengths_to_offsets
from coursepulse.llm.encoding import tokenizer_path
from coursepulse.llm.packing import (
    SequenceLimits,
    pack_conversations,
    pack_documents,
    packed_conversations,
    packed_documents,
    place,
)
from tests.llm.corpora import documents, random_words


@pytest.fixture(scope="module")
def path():
    return tokenizer_path("word_bpe_49k.json")


@pytest.fixture(scope="module")
def ids_of(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def group_contiguous_pieces(pieces, key_col, position_col):
    """Group pieces by key in position order, asserting that each group is contiguous from 0."""
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[position_col]):
        assert piece[position_col] == sum(
            previous.length for previous in groups[piece[key_col]]
        )
        groups[piece[key_col]].append(piece)
    return groups


def concat_piece_buffers(pieces, column="ids", dtype="<u4"):
    return np.frombuffer(b"".join(piece[column] for piece in pieces), dtype).tolist()


def assert_within_limits(pieces, limits):
    for sequence in group_contiguous_pieces(pieces, "sequence_id", "offset").values():
        assert sum(piece.length for piece in sequence) <= limits.tokens
        assert len(sequence) <= limits.segments
        assert (
            sum(concat_piece_buffers(sequence, "loss_mask", bool)) <= limits.loss_tokens
        )


def test_sample_documents_round_trip_with_little_padding(
    spark, sample_dir, sample_texts, ids_of
):
    pieces = packed_documents(spark, sample_dir).collect()
    by_document = group_contiguous_pieces(pieces, "doc_id", "start")
    for doc_id, text in sample_texts:
        ids = np.array(ids_of(text), "<u4")
        assert sum(piece.length for piece in by_document[doc_id]) == len(ids)
        for piece in by_document[doc_id]:
            assert piece.doc_tokens == len(ids)
            assert piece.ids_crc32 == zlib.crc32(
                ids[piece.start : piece.start + piece.length]
            )
    sequences = group_contiguous_pieces(pieces, "sequence_id", "offset").values()
    lengths = [sum(piece.length for piece in sequence) for sequence in sequences]
    assert max(lengths) <= 2048
    assert np.mean(lengths) > 0.995 * 2048


def test_edge_case_rows_round_trip_regardless_of_partitioning(spark, path, ids_of):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, " ".join(random_words(random.Random(1), 30_000))),
    ]
    rows += [(doc_id, "the same text") for doc_id in range(10, 200)]
    docs = documents(spark, rows).withColumns({"start": F.lit("x"), "pool": F.lit("y")})
    limits = SequenceLimits(tokens=512, segments=4, loss_tokens=500)
    pieces = pack_documents(docs, path, limits).collect()
    assert_within_limits(pieces, limits)
    actual = {
        doc_id: concat_piece_buffers(doc_pieces)
        for doc_id, doc_pieces in group_contiguous_pieces(
            pieces, "doc_id", "start"
        ).items()
    }
    assert actual == {doc_id: ids_of(text) for doc_id, text in rows}
    assert pack_documents(docs.repartition(5), path, limits).collect() == pieces


def test_conversations_are_not_split_and_loss_covers_only_assistant_turns(
    spark, path, ids_of
):
    # The chat turns are synthetic test data.
    rng = random.Random(2)
    roles = ["user", "assistant", None, "assistant"]
    turns = [
        (conv_id, turn, role, " ".join(random_words(rng, rng.randrange(8))) or None)
        for conv_id in range(80)
        for turn, role in enumerate(roles[: rng.randint(1, 4)])
    ]
    schema = "conv_id long, turn long, role string, text string"
    turns_df = spark.createDataFrame(turns[::-1] + turns[:9], schema)
    limits = SequenceLimits(tokens=256, segments=6, loss_tokens=90)
    pieces = pack_conversations(turns_df, path, limits).collect()
    assert_within_limits(pieces, limits)
    assert sorted(piece.conv_id for piece in pieces) == list(range(80))
    for piece in pieces:
        encoded_turns = [
            (role, ids_of(text))
            for conv_id, _, role, text in turns
            if conv_id == piece.conv_id
        ]
        assert concat_piece_buffers([piece]) == [
            token for _, ids in encoded_turns for token in ids
        ]
        expected_mask = [
            role == "assistant" for role, ids in encoded_turns for _ in ids
        ]
        assert concat_piece_buffers([piece], "loss_mask", bool) == expected_mask


def test_sample_conversations_respect_limits_and_split_only_if_oversized(
    spark, sample_dir, ids_of
):
    ids, masks = defaultdict(list), defaultdict(list)
    for turn in (
        pq.read_table(f"{sample_dir}/conversations.parquet").sort_by("turn").to_pylist()
    ):
        token_ids = ids_of(turn["text"])
        ids[turn["conv_id"]] += token_ids
        masks[turn["conv_id"]] += [turn["role"] == "assistant"] * len(token_ids)
    pieces = packed_conversations(spark, sample_dir).collect()
    for sequence in group_contiguous_pieces(pieces, "sequence_id", "offset").values():
        assert len(sequence) <= 32
        assert sum(piece.length for piece in sequence) <= 2048
        assert sum(piece.loss_tokens for piece in sequence) <= 1536
    conversations = group_contiguous_pieces(pieces, "conv_id", "start")
    assert conversations.keys() == ids.keys()
    for conv_id, conv_pieces in conversations.items():
        assert sum(piece.length for piece in conv_pieces) == len(ids[conv_id])
        assert (
            len(conv_pieces) == 1
            or len(ids[conv_id]) > 2048
            or sum(masks[conv_id]) > 1536
        )
        for piece in conv_pieces:
            span = slice(piece.start, piece.start + piece.length)
            assert piece.ids_crc32 == zlib.crc32(np.array(ids[conv_id][span], "<u4"))
            assert piece.loss_mask_crc32 == zlib.crc32(bytes(masks[conv_id][span]))


def test_heuristic_pairs_examples_with_complementary_loss_token_counts():
    masks = [[1, 1, 1, 1, 0]] * 2 + [[1, 0, 0, 0, 0]] * 2
    loss_prefix_sums = lengths_to_offsets(np.concatenate(masks))
    placements = place(
        np.arange(0, 21, 5), loss_prefix_sums, SequenceLimits(10, 4, 5), min_cut=None
    )
    sequence_by_example = {piece.start // 5: piece.sequence for piece in placements}
    assert sequence_by_example == {0: 0, 2: 0, 1: 1, 3: 1}


def test_duplicate_rows_and_empty_table(spark, path):
    assert pack_documents(documents(spark, [(1, "a"), (1, "a")]), path).count() == 2
    assert pack_documents(documents(spark, []), path).collect() == []
