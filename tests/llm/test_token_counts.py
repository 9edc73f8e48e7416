import json
import random
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from coursepulse.llm.arrays import from_binary
from coursepulse.llm.encoding import Encoder, tokenizer_path
from coursepulse.llm.token_counts import apply_edit_log, count_tokens
from coursepulse.sources.folders import checkpoint_to_shared_storage
from tests.llm.corpora import documents, random_words

EDIT_LOG_SCHEMA = "doc_id long, start int, length int, replacement string"
FRAGMENTS = [
    *"ab AΣς1'.,<|>\n\t\r\0\x1c\x85\xa0é日😀İ",
    *["  ", "'s", "'ll", "the", " word", "<|endoftext|>", "<|startoftext|>"],
    *[
        "\N{COMBINING ACUTE ACCENT}",
        "\N{EM SPACE}",
        "\N{COMBINING LONG SOLIDUS OVERLAY}",
    ],
]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def path(request):
    return tokenizer_path(request.param)


def random_edge_case_text(rng, max_fragments):
    return "".join(rng.choices(FRAGMENTS, k=rng.randint(0, max_fragments)))


def reference_token_ids(path, texts):
    encodings = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    return [encoding.ids for encoding in encodings]


def test_segmented_encoding_matches_full_text_encoding(path, sample_texts):
    rng = random.Random(1)
    encoder = Encoder(Path(path).read_text())
    texts = [random_edge_case_text(rng, 30) for _ in range(4000)]
    texts += [text for _, text in sample_texts[:99]]
    for batch in (texts[::2], texts, [""]):
        ids = encoder.encode(from_binary(pa.array(batch)))
        assert ids.to_lists().to_pylist() == reference_token_ids(path, batch)


def test_rejects_tokenizer_that_does_not_split_at_segment_boundaries():
    config = json.loads(Path(tokenizer_path("byte_bpe_50k.json")).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    with pytest.raises(ValueError, match="does not split"):
        Encoder(json.dumps(config))


def test_token_counts_are_correct_after_successive_edits(spark, path):
    rng = random.Random(2)
    texts = [random_edge_case_text(rng, rng.choice([0, 5, 400])) for _ in range(300)]
    counts_df = count_tokens(documents(spark, list(enumerate(texts))).coalesce(2), path)
    for _ in range(4):
        edit_log = []
        for doc_id, text in enumerate(texts):
            positions = range(len(text) + 1)
            starts = sorted(
                rng.sample(positions, min(rng.randrange(4), len(positions)))
            )
            for start, max_end in reversed(list(zip(starts, [*starts[1:], len(text)]))):
                length = min(rng.choice([0, 1, 3, 500]), max_end - start)
                replacement = random_edge_case_text(rng, rng.choice([0, 2, 300]))
                edit_log.append((doc_id, start, length, replacement))
                head = texts[doc_id][:start]
                tail = texts[doc_id][start + length :]
                texts[doc_id] = head + replacement + tail
        counts_df = checkpoint_to_shared_storage(
            apply_edit_log(
                counts_df, spark.createDataFrame(edit_log, EDIT_LOG_SCHEMA), path
            )
        )
        actual = [
            (row.text, row.n_tokens) for row in counts_df.orderBy("doc_id").collect()
        ]
        assert actual == list(zip(texts, map(len, reference_token_ids(path, texts))))


def test_edge_case_rows_and_small_edit_in_long_text(spark):
    path = tokenizer_path("byte_bpe_50k.json")
    long_text = " ".join(random_words(random.Random(3), 100_000))
    rows = [(1, None), (2, "abcdef"), (2, "abcdef"), (3, long_text), (None, "no id")]
    edit_log = [
        (1, 5, 5, "new"),
        (2, 1, 3, "X"),
        (2, 1, 3, "X"),
        (2, 2, 3, None),
        (2, None, 1, "?"),
    ]
    edit_log += [(2, -4, None, "<"), (3, 300_000, 2, " in between "), (None, 0, 1, "")]
    docs = documents(spark, rows).withColumns(
        {"edits": F.lit("mine"), "n_tokens": F.lit("old")}
    )
    result = apply_edit_log(
        count_tokens(docs, path), spark.createDataFrame(edit_log, EDIT_LOG_SCHEMA), path
    )
    actual = result.orderBy("doc_id").collect()
    expected_texts = [
        "no id",
        "new",
        "<aXf",
        "<aXf",
        f"{long_text[:300_000]} in between {long_text[300_002:]}",
    ]
    assert [row.text for row in actual] == expected_texts
    assert [row.n_tokens for row in actual] == list(
        map(len, reference_token_ids(path, expected_texts))
    )
    assert [(row.n_edits, row.edits) for row in actual] == [
        (n, "mine") for n in (0, 1, 3, 3, 1)
    ]
    assert actual[-1].reencoded_chars < 200


def test_empty_table(spark):
    path = tokenizer_path("byte_bpe_50k.json")
    counts_df = count_tokens(documents(spark, []), path)
    assert (
        apply_edit_log(
            counts_df, spark.createDataFrame([], EDIT_LOG_SCHEMA), path
        ).collect()
        == []
    )
