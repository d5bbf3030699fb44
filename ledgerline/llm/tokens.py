"""Token ids of whole text columns with a public byte-level BPE vocabulary.

A text can be cut before every space that a visible character follows: no token reaches
across such a place. So each distinct piece is encoded once per task and looked up after
that, which makes encoding a matter of array operations. The vocabulary is read on the
driver from a `.tiktoken` rank file and sent to the tasks (a few MB).
"""

from __future__ import annotations

import base64
import os

import numpy as np
import tiktoken
from pyspark.sql import SparkSession

from ledgerline.llm.words import mix

#: How the vocabulary's texts are split before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.tiktoken"
#: Pieces a task remembers before it starts afresh.
REMEMBERED = 500_000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_VALUES = np.random.default_rng(23).integers(1, 2**63, 256, dtype=np.uint64)
# Characters after a space that are surely no white space, by their first byte.
_VISIBLE = np.zeros(256, bool)
_VISIBLE[33:127] = True
_VISIBLE[0xC3:0xE1] = True
_VISIBLE[0xE4:] = True


def vocabulary_bytes(path: str | None = None) -> bytes:
    """The rank file at `path`; by default the 50k vocabulary in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        return file.read()


def shared_vocabulary(spark: SparkSession, path: str | None = None):
    return spark.sparkContext.broadcast(vocabulary_bytes(path))


class Tokenizer:
    """Encodes texts; ids fit 16 bits, and `end` is the first id that the vocabulary leaves free."""

    def __init__(self, ranks: bytes):
        pairs = (line.split() for line in ranks.splitlines() if line)
        merges = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.end = max(merges.values()) + 1
        if self.end >= 1 << 16:
            raise ValueError("the vocabulary needs more than 16 bits per id")
        self.encoding = tiktoken.Encoding("vocabulary", pat_str=PATTERN, mergeable_ranks=merges, special_tokens={})
        self.known: dict[int, bytes] = {}

    def pieces(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Where the pieces of some texts start; texts never share one."""
        cut = np.zeros(len(data), bool)
        cut[:-1] = (data[:-1] == 32) & _VISIBLE[data[1:]]
        cut[offsets[:-1][np.diff(offsets) > 0]] = True
        edges = offsets[1:-1]  # a text's last space isn't followed by the next text
        edges = edges[(edges > 0) & (edges < len(data))]
        last = edges - 1
        cut[last] &= np.isin(last, offsets[:-1])
        return np.flatnonzero(cut)

    def encode(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The distinct pieces' ids, one after the other, and for every piece its place there."""
        ends = np.append(starts[1:], len(data))
        powers = np.full(len(data) + 1, _BASE, np.uint64)
        powers[0] = 1
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_VALUES[data] * np.multiply.accumulate(powers)[:-1], out=sums[1:])
        powers[1:] = _INVERSE
        names = mix((sums[ends] - sums[starts]) * np.multiply.accumulate(powers)[starts])
        distinct, first, which = np.unique(names, return_index=True, return_inverse=True)
        if len(self.known) > REMEMBERED:
            self.known.clear()
        raw, known = data.tobytes(), self.known
        tokens = []
        for name, a, b in zip(distinct.tolist(), starts[first].tolist(), ends[first].tolist(), strict=True):
            found = known.get(name)
            if found is None:
                ids = self.encoding.encode_ordinary(raw[a:b].decode())
                found = known[name] = np.array(ids, np.uint16).tobytes()
            tokens.append(found)
        sizes = np.fromiter(map(len, tokens), np.int64, len(tokens)) // 2
        return np.frombuffer(b"".join(tokens), np.uint16), np.stack([np.cumsum(sizes) - sizes, sizes])[:, which]

    def texts(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of some texts, and each text's bounds in them."""
        if not len(data):
            return np.zeros(0, np.uint16), np.zeros(len(offsets), np.int64)
        starts = self.pieces(data, offsets)
        ids, (place, size) = self.encode(data, starts)
        ends = np.cumsum(size)
        flat = ids[np.arange(ends[-1]) + np.repeat(place - (ends - size), size)]
        return flat, np.append(0, ends)[np.searchsorted(starts, offsets)]
