"""Token counts that update incrementally after edits, without re-encoding whole documents.

Each document stores a segment tree in the `token_tree` column. A leaf is a short run of whole
pre-tokens; every node holds its subtree's character and token counts. An edit re-encodes the leaves
it overlaps, with a one-character margin on each side, and updates the sums up to the root.

Persist the output of `count_tokens` as a table, and apply each later batch of edits to that table.
"""

from collections.abc import Iterable, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursepulse.llm.arrays import Ragged, from_binary, run_offsets
from coursepulse.llm.encoding import Encoder, broadcast_encoder
from coursepulse.llm.tasks import (
    MEGABYTE,
    to_spark_schema,
    make_text_udf,
    sanitize_text,
)

LEAF_BYTES = 64

_INDEX_SCHEMA = pa.schema({"n_tokens": pa.int64(), "token_tree": pa.binary()})
_EDITED_SCHEMA = pa.schema(
    [
        ("text", pa.string()),
        *_INDEX_SCHEMA,
        ("n_edits", pa.int64()),
        ("reencoded_chars", pa.int64()),
    ]
)


class TokenTree:
    """An array-backed complete binary tree: node 1 is the root, and n has children 2n and 2n + 1."""

    def __init__(self, serialized: bytes):
        self._load(serialized)

    def _load(self, serialized: bytes) -> None:
        self._nodes = np.frombuffer(serialized, "<i4").reshape(-1, 2).copy()
        self._width = len(self._nodes) // 2

    @staticmethod
    def build(leaves: np.ndarray) -> bytes:
        """Build and serialize a tree from rows of (character count, token count)."""
        width = 1 << max(len(leaves) - 1, 0).bit_length()
        nodes = np.zeros((2 * width, 2), "<i4")
        nodes[width : width + len(leaves)] = leaves
        while width > 1:
            level = nodes[width : 2 * width]
            width //= 2
            nodes[width : 2 * width] = level[::2] + level[1::2]
        return nodes.tobytes()

    @property
    def tokens(self) -> int:
        return int(self._nodes[1, 1])

    def stored(self) -> bytes:
        return self._nodes.tobytes()

    def leaf_at(self, position: int) -> tuple[int, int, int]:
        """Return the index, start offset and end offset of the leaf containing a character."""
        char_counts, node, start = self._nodes[:, 0], 1, 0
        while node < self._width:
            node *= 2
            if position >= start + char_counts.item(node):
                start += char_counts.item(node)
                node += 1
        return node - self._width, start, start + char_counts.item(node)

    def replace(self, changes: list[tuple[int, int, np.ndarray]]) -> None:
        """Replace inclusive leaf ranges, given in order as (first leaf, last leaf, new leaves).

        Existing leaves absorb small growth. Only a long insertion rebuilds the tree from its counts.
        """
        if any(len(leaves) > 2 * (last - first) + 4 for first, last, leaves in changes):
            old_leaves = self._nodes[self._width :]
            parts = []
            cursor = 0
            for first, last, leaves in changes:
                parts = [*parts, old_leaves[cursor:first], leaves]
                cursor = last + 1
            leaves = np.concatenate([*parts, old_leaves[cursor:]])
            self._load(self.build(leaves[leaves[:, 0] > 0]))
            return
        for first, last, leaves in changes:
            low = self._width + first
            high = self._width + last + 1
            self._nodes[low:high] = 0
            slots = low + np.arange(len(leaves)) * (high - low) // max(len(leaves), 1)
            np.add.at(self._nodes, slots, leaves)
            while low > 1:
                low, high = low // 2, (high + 1) // 2
                children = self._nodes[2 * low : 2 * high]
                self._nodes[low:high] = children[::2] + children[1::2]


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add or overwrite the `n_tokens` and `token_tree` columns. Null text has zero tokens."""
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_file)

    def build_index(texts: pa.Array) -> list:
        leaves = _build_leaves(get_encoder(), texts)
        leaves_by_doc = [leaves.row(i) for i in range(len(texts))]
        return [
            [rows[:, 1].sum() for rows in leaves_by_doc],
            [TokenTree.build(rows) for rows in leaves_by_doc],
        ]

    token_index = make_text_udf(build_index, _INDEX_SCHEMA, 2 * MEGABYTE)(
        sanitize_text()
    )
    return docs.withColumns({name: token_index[name] for name in _INDEX_SCHEMA.names})


def apply_edits(
    indexed_docs: DataFrame, edits: Column, tokenizer_file: str
) -> DataFrame:
    """Apply edits to the output of `count_tokens`, updating `text`, `n_tokens` and `token_tree`.

    `edits` is an array of (`start`, `length`, `replacement`), using zero-based character offsets
    into the text before editing. Adds `n_edits` (the number applied) and `reencoded_chars`. Edits
    are sorted by these three fields, and each is clipped to the text and to the end of earlier
    edits. Edits with a null start are skipped; any other null, including null text, counts as empty.
    """
    get_encoder = broadcast_encoder(indexed_docs.sparkSession, tokenizer_file)

    def edit_batch(texts: pa.Array, trees: pa.Array, edit_lists: pa.Array) -> pa.Array:
        return _edit_batch(get_encoder(), texts, trees, edit_lists).to_struct_array()

    edited = F.arrow_udf(edit_batch, to_spark_schema(_EDITED_SCHEMA))(
        sanitize_text(), "token_tree", edits
    )
    return indexed_docs.withColumns(
        {name: edited[name] for name in _EDITED_SCHEMA.names}
    )


def apply_edit_log(
    indexed_docs: DataFrame, edit_log: DataFrame, tokenizer_file: str
) -> DataFrame:
    """Run `apply_edits` from a log with one row per `doc_id` and edit, ignoring duplicate rows."""
    edit = F.struct("start", "length", "replacement")
    edits_by_doc = edit_log.groupBy(F.col("doc_id").alias("edited")).agg(
        F.collect_set(edit).alias("edits")
    )
    joined = indexed_docs.join(
        edits_by_doc, indexed_docs["doc_id"] == edits_by_doc["edited"], "left"
    )
    return apply_edits(joined, edits_by_doc["edits"], tokenizer_file).drop(
        edits_by_doc["edited"], edits_by_doc["edits"]
    )


class _EditRegion(NamedTuple):
    """A contiguous range of leaves, with its character span and the edits it contains."""

    first_leaf: int
    last_leaf: int
    start: int
    end: int
    edits: list[tuple[int, int, str]]


def _build_leaves(encoder: Encoder, texts: pa.Array) -> Ragged:
    """Return the character and token counts of each text's leaves."""
    data = from_binary(texts)
    boundaries = encoder.borders(data)
    token_ids = encoder.encode_segments(Ragged(data.values, boundaries))
    row_idx = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(boundaries, data.offsets))
    )
    leaf_offsets = run_offsets(
        row_idx, (boundaries[:-1] - data.offsets[row_idx]) // LEAF_BYTES
    )
    char_counts = pc.utf8_length(
        Ragged(data.values, boundaries[leaf_offsets]).to_binary().view(pa.string())
    )
    leaves = np.column_stack(
        [char_counts.to_numpy(), np.diff(token_ids.offsets[leaf_offsets])]
    ).astype(np.int32)
    return Ragged(leaves, np.searchsorted(boundaries[leaf_offsets], data.offsets))


def _edit_batch(
    encoder: Encoder, texts: pa.Array, serialized_trees: pa.Array, edits: pa.Array
) -> pa.RecordBatch:
    texts, trees = texts.to_pylist(), [
        TokenTree(tree) for tree in serialized_trees.to_pylist()
    ]
    regions_by_doc = list(
        map(_find_edit_regions, map(len, texts), trees, edits.to_pylist())
    )
    fragments_by_doc = [
        [
            _splice_edits(text, region.start, region.end, region.edits)
            for region in regions
        ]
        for text, regions in zip(texts, regions_by_doc)
    ]
    leaves = _build_leaves(
        encoder, pa.array(fragments_by_doc, pa.list_(pa.string())).flatten()
    )
    new_leaves = map(leaves.row, range(len(leaves.lengths)))

    rows = []
    for text, tree, regions, fragments in zip(
        texts, trees, regions_by_doc, fragments_by_doc
    ):
        tree.replace(
            [
                (region.first_leaf, region.last_leaf, next(new_leaves))
                for region in regions
            ]
        )
        applied_edits = [edit for region in regions for edit in region.edits]
        edited_text = _splice_edits(text, 0, len(text), applied_edits)
        rows.append(
            (
                edited_text,
                tree.tokens,
                tree.stored(),
                len(applied_edits),
                sum(map(len, fragments)),
            )
        )
    return pa.record_batch(list(zip(*rows)), schema=_EDITED_SCHEMA)


def _find_edit_regions(
    size: int, tree: TokenTree, edits: Iterable[Mapping | None] | None
) -> list[_EditRegion]:
    """Return the regions to re-encode.

    A region's endpoints lie between unchanged characters, so they remain pre-token boundaries.
    """
    valid_edits = [
        (edit["start"], edit["length"] or 0, edit["replacement"] or "")
        for edit in edits or []
        if edit and edit["start"] is not None
    ]
    regions, cursor = [], 0
    for position, length, replacement in sorted(valid_edits):
        start = min(max(position, cursor), size)
        cursor = min(max(position + length, start), size)
        first_leaf, region_start, _ = tree.leaf_at(max(start - 1, 0))
        last_leaf, _, region_end = tree.leaf_at(max(min(cursor, size - 1), 0))
        if regions and first_leaf <= regions[-1].last_leaf:
            regions[-1] = regions[-1]._replace(last_leaf=last_leaf, end=region_end)
        else:
            regions.append(
                _EditRegion(first_leaf, last_leaf, region_start, region_end, [])
            )
        regions[-1].edits.append((start, cursor, replacement))
    return regions


def _splice_edits(
    text: str, start: int, end: int, edits: list[tuple[int, int, str]]
) -> str:
    parts = []
    for edit_start, edit_end, replacement in edits:
        parts += [text[start:edit_start], replacement]
        start = edit_end
    return "".join([*parts, text[start:end]])
