"""Token counts that follow edits without encoding whole texts again.

Each document keeps a segment tree. Its leaves are runs of pieces that no token reaches
across, with their length in characters and their number of tokens; every inner node holds
the sums below it. An edit finds the leaves it touches by descending the tree, encodes them
again together with the text that decides where tokens may end around them, and updates the
sums on the way to the root. The root then holds the new count.

NULL texts have no tree and stay NULL. Edits beyond a text's end act at its end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.tokens import Tokenizer, shared_vocabulary
from ledgerline.llm.words import blocks, column_bytes

#: Pieces, about as many words, of a leaf.
LEAF_PIECES = 32


class SegmentTree:
    """Characters and tokens of the leaves of one text; node 1 is the root."""

    def __init__(self, packed: bytes):
        nodes = np.frombuffer(packed, np.int32).reshape(2, -1)
        self.leaves = nodes.shape[1] // 2
        self.chars, self.tokens = nodes.tolist()

    def packed(self) -> bytes:
        return np.array([self.chars, self.tokens], np.int32).tobytes()

    def leaf_at(self, char: int) -> tuple[int, int]:
        """The leaf that holds a character, or the last one with text, and where it starts."""
        node, start = 1, 0
        char = min(char, self.chars[1] - 1)
        while node < self.leaves:
            node *= 2
            if char - start >= self.chars[node]:
                start += self.chars[node]
                node += 1
        return node, start

    def set(self, node: int, chars: int, tokens: int) -> None:
        more_chars, more_tokens = chars - self.chars[node], tokens - self.tokens[node]
        while node:
            self.chars[node] += more_chars
            self.tokens[node] += more_tokens
            node //= 2

    def split(self, node: int, chars: np.ndarray, tokens: np.ndarray) -> None:
        """Put several leaves in the place of one. Emptied leaves go; no text is encoded."""
        old = np.array([self.chars[self.leaves :], self.tokens[self.leaves :]])
        at = node - self.leaves
        new = np.concatenate([old[:, :at], [chars, tokens], old[:, at + 1 :]], axis=1)
        self.__init__(_build(*new[:, new[0] > 0]))


def _build(chars: np.ndarray, tokens: np.ndarray) -> bytes:
    width = 1 << max(0, len(chars) - 1).bit_length()
    nodes = np.zeros((2, 2 * width), np.int32)
    nodes[:, width : width + len(chars)] = chars, tokens
    while width > 1:
        width //= 2
        nodes[:, width : 2 * width] = nodes[:, 2 * width : 4 * width : 2] + nodes[:, 2 * width + 1 : 4 * width : 2]
    return nodes.tobytes()


def _leaves(data: np.ndarray, offsets: np.ndarray, tokenizer: Tokenizer) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Characters and tokens of the leaves of some texts, and each text's bounds in them."""
    pieces = tokenizer.pieces(data, offsets)
    size = tokenizer.encode(data, pieces)[1][1]
    bounds = np.searchsorted(pieces, offsets)
    place = np.arange(len(pieces)) - np.repeat(bounds[:-1], np.diff(bounds))
    leaves = np.flatnonzero(place % LEAF_PIECES == 0)
    chars = np.add.reduceat(((data & 0xC0) != 0x80).astype(np.int64), pieces[leaves])
    return chars, np.add.reduceat(size, leaves), np.searchsorted(leaves, bounds)


def _encode_leaf(tree: SegmentTree, leaf: int, text: str, tokenizer: Tokenizer) -> None:
    """Give a leaf a new text; one with too many pieces is split."""
    if text.count(" ") < LEAF_PIECES:
        tree.set(leaf, len(text), len(tokenizer.encoding.encode_ordinary(text)))
        return
    data = np.frombuffer(text.encode(), np.uint8)
    chars, tokens, _ = _leaves(data, np.array([0, len(data)]), tokenizer)
    tree.split(leaf, chars, tokens)


def edit(text: str, tree: SegmentTree, start: int, removed: int, inserted: str, tokenizer: Tokenizer) -> tuple[str, int]:
    """Apply one edit to a text and its tree; returns the new text and the characters encoded."""
    start = min(max(start, 0), len(text))
    stop = min(start + max(removed, 0), len(text))
    if not text:
        _encode_leaf(tree, tree.leaves, inserted, tokenizer)
        return inserted, len(inserted)
    # Whether a leaf may start at a place depends on the two characters after it. So the leaf
    # before is encoded as well if the edit begins there, and the one after if it ends there.
    first, begin = tree.leaf_at(max(start - 1, 0))
    if start - begin < 2 and begin:
        first, begin = tree.leaf_at(begin - 1)
    last, end = tree.leaf_at(stop)
    end += tree.chars[last]
    region = text[begin:start] + inserted + text[stop:end]
    for leaf in range(first + 1, last + 1):
        tree.set(leaf, 0, 0)
    _encode_leaf(tree, first, region, tokenizer)
    return text[:start] + inserted + text[stop:], len(region)


def token_trees(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Add tree (binary), the segment tree of each text, to `docs`."""
    shared = shared_vocabulary(docs.sparkSession, vocabulary)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer(shared.value)
        for batch in batches:
            for part in blocks(batch, "text"):
                data, offsets = column_bytes(part.column("text"))
                trees = [_build(np.zeros(1, int), np.zeros(1, int))] * len(part)
                if len(data):
                    chars, tokens, bounds = _leaves(data, offsets, tokenizer)
                    for i in np.flatnonzero(np.diff(bounds)):
                        trees[i] = _build(chars[bounds[i] : bounds[i + 1]], tokens[bounds[i] : bounds[i + 1]])
                valid = part.column("text").is_valid().to_pylist()
                tree = pa.array([t if v else None for t, v in zip(trees, valid, strict=True)], pa.binary())
                yield pa.record_batch({**{c: part.column(c) for c in part.schema.names}, "tree": tree})

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(build, f"{columns}, tree binary")


def recounted(trees: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Apply edits to texts with trees and count their tokens again.

    `trees` has doc_id, text, tree and edits: array<struct<start, removed: int, inserted:
    string>>, in characters, applied in order. Returns doc_id, text and tree after the edits,
    tokens_before, tokens_after and encoded_chars, the characters that had to be encoded.
    NULL edits or insertions change nothing and insert nothing.
    """
    shared = shared_vocabulary(trees.sparkSession, vocabulary)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer(shared.value)
        for batch in batches:
            for part in blocks(batch, "text"):
                rows = []
                for text, packed, edits in zip(*(part.column(c).to_pylist() for c in ("text", "tree", "edits")), strict=True):
                    if text is None:
                        rows.append((None, None, None, None, 0))
                        continue
                    tree, encoded = SegmentTree(packed), 0
                    before = tree.tokens[1]
                    for e in edits or []:
                        if e is not None:
                            text, chars = edit(text, tree, e["start"] or 0, e["removed"] or 0, e["inserted"] or "", tokenizer)
                            encoded += chars
                    rows.append((text, tree.packed(), before, tree.tokens[1], encoded))
                kinds = {"text": pa.string(), "tree": pa.binary(), "tokens_before": pa.int64(), "tokens_after": pa.int64(), "encoded_chars": pa.int64()}
                columns = zip(*rows, strict=True)
                yield pa.record_batch({"doc_id": part.column("doc_id"), **{c: pa.array(v, t) for (c, t), v in zip(kinds.items(), columns, strict=True)}})

    return trees.select("doc_id", "text", "tree", "edits").mapInArrow(
        apply, "doc_id bigint, text string, tree binary, tokens_before bigint, tokens_after bigint, encoded_chars bigint"
    )


def recounted_documents(docs: DataFrame) -> DataFrame:
    """Token counts of documents before and after their edits (doc_id, text, edits)."""
    trees = token_trees(docs.select("doc_id", "text", "edits"))
    return recounted(trees).select(
        "doc_id", "tokens_before", "tokens_after", "encoded_chars", F.char_length("text").cast("long").alias("chars_after")
    )
