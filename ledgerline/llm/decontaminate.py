"""Find and remove documents that repeat passages of a benchmark, by suffix arrays.

Every task builds a suffix array over the words of its shard of the documents and
binary-searches all benchmark suffixes in it. Matches of a whole window (ten words, or
all words of a shorter item) are extended to the longest verbatim match. Documents stay
where they are: nothing is shuffled, and each is judged on its whole text.

Words are runs of ASCII letters and digits (A-Z folded) and non-ASCII characters.
NULL and empty texts have no words and match nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.words import Words, blocks, column_bytes, split_words

WINDOW = 10
#: Benchmark text searched in one pass over the documents; a larger benchmark takes several.
BENCHMARK_BYTES = 64 << 20
#: Places looked at together when matches are opened up.
OPENED = 1 << 20

MATCHES = "array<struct<item: string, start: int, length: int>>"
_MATCH_TYPE = pa.list_(pa.struct([("item", pa.string()), ("start", pa.int32()), ("length", pa.int32())]))


@dataclass
class Benchmark:
    """Items as fingerprints of their words, one after the other."""

    names: list[str | None]
    words: np.ndarray
    bounds: np.ndarray
    window: int


@dataclass
class SuffixArray:
    """All suffixes of the words of some texts, sorted by their first `depth` words at least.

    A suffix ends with its text. `ids` numbers the distinct words from 1; 0 stands
    for the end of a text.
    """

    vocabulary: np.ndarray
    ids: np.ndarray
    ends: np.ndarray
    order: np.ndarray

    def word(self, start: np.ndarray, offset: int | np.ndarray) -> np.ndarray:
        at = start + offset
        return np.where(at < self.ends[start], self.ids[np.minimum(at, len(self.ids) - 1)], 0)


def suffix_array(words: Words, depth: int) -> SuffixArray:
    """Sort the suffixes by prefix doubling: only those still tied are sorted again."""
    vocabulary, ids = np.unique(words.hashes, return_inverse=True)
    ids = ids.astype(np.int64) + 1
    n = len(ids)
    ends = np.repeat(words.bounds[1:], np.diff(words.bounds))
    left = ends - np.arange(n)
    bits = int(len(vocabulary)).bit_length()
    known = max(1, min(63 // bits, n))
    key = ids.copy()
    for k in range(1, known):
        key <<= bits
        key[: n - k] |= np.where(left[: n - k] > k, ids[k:], 0)
    order = np.argsort(key)
    key = key[order]
    begins = np.concatenate([[True], key[1:] != key[:-1]])
    while True:
        # A suffix's rank: the first place of those it is tied with.
        places = np.maximum.accumulate(np.where(begins, np.arange(n), 0))
        tied = np.flatnonzero(~(begins & np.append(begins[1:], True)))
        if known >= depth or not len(tied):
            return SuffixArray(vocabulary, ids, ends, order)
        rank = np.empty(n, np.int64)
        rank[order] = places + 1
        at = order[tied]
        after = np.where(left[at] > known, rank[np.minimum(at + known, n - 1)], 0)
        key = places[tied] * (n + 1) + after
        again = np.argsort(key)
        order[tied] = at[again]
        key = key[again]
        begins[tied] = np.concatenate([[True], key[1:] != key[:-1]])
        known *= 2


def _narrow(suffixes: SuffixArray, low, high, offset: int, wanted, right: bool) -> np.ndarray:
    """Binary search in many ranges at once for where the word at `offset` reaches `wanted`."""
    low, high = low.copy(), high.copy()
    while True:
        open_ = np.flatnonzero(low < high)
        if not len(open_):
            return low
        middle = (low[open_] + high[open_]) // 2
        word = suffixes.word(suffixes.order[middle], offset)
        below = word <= wanted[open_] if right else word < wanted[open_]
        low[open_[below]] = middle[below] + 1
        high[open_[~below]] = middle[~below]


def _search(suffixes: SuffixArray, benchmark: Benchmark) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Maximal verbatim matches of at least a window: item, its first word, place in the shard, length."""
    at = np.searchsorted(suffixes.vocabulary, benchmark.words)
    at = np.minimum(at, len(suffixes.vocabulary) - 1)
    query = np.where(suffixes.vocabulary[at] == benchmark.words, at + 1, -1)
    sizes = np.diff(benchmark.bounds)
    item = np.repeat(np.arange(len(sizes)), sizes)
    left = np.repeat(benchmark.bounds[1:], sizes) - np.arange(len(query))
    window = np.minimum(sizes, benchmark.window)[item]
    start = np.flatnonzero((left >= window) & (query > 0))
    low, high = np.zeros(len(start), np.int64), np.full(len(start), len(suffixes.order), np.int64)
    for offset in range(int(window.max(initial=0))):
        active = np.flatnonzero(window[start] > offset)
        wanted = query[start[active] + offset]
        first = _narrow(suffixes, low[active], high[active], offset, wanted, right=False)
        high[active] = _narrow(suffixes, first, high[active], offset, wanted, right=True)
        low[active] = first
        found = low < high
        start, low, high = start[found], low[found], high[found]
    # Keep matches that can't be extended to the left, and extend them to the right. Repetitive
    # texts match in very many places, so the ranges are opened a part at a time.
    text_start = np.concatenate([[True], suffixes.ends[1:] != suffixes.ends[:-1]])
    kept = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    ends = np.cumsum(high - low)
    for first in range(0, int(ends[-1]) if len(ends) else 0, OPENED):
        nth = np.arange(first, min(first + OPENED, int(ends[-1])))
        of = np.searchsorted(ends, nth, side="right")
        begin, place = start[of], suffixes.order[high[of] - (ends[of] - nth)]
        maximal = (begin == benchmark.bounds[item[begin]]) | text_start[place]
        maximal |= query[begin - 1] != suffixes.ids[place - 1]
        kept.append((begin[maximal], place[maximal]))
    begin, place = (np.concatenate(x) for x in zip(*kept, strict=True))
    length = window[begin].copy()
    growing = np.arange(len(begin))
    while len(growing):
        b, p, k = begin[growing], place[growing], length[growing]
        growing = growing[k < left[b]]
        b, p, k = begin[growing], place[growing], length[growing]
        growing = growing[suffixes.word(p, k) == query[b + k]] if len(growing) else growing
        length[growing] += 1
    return item[begin], begin, place, length


def _matcher(benchmark, last: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = benchmark.value
        depth = int(min(items.window, np.diff(items.bounds).max(initial=1)))
        for batch in batches:
            for part in blocks(batch, "text"):
                words = split_words(*column_bytes(part.column("text")))
                found = [(np.zeros(0, np.int64),) * 4]
                if len(words.hashes) and len(items.words):
                    found = [_search(suffix_array(words, depth), items)]
                item, _, place, length = found[0]
                text = np.searchsorted(words.bounds, place, side="right") - 1
                order = np.lexsort((length, place, text))
                text, place, length, item = text[order], place[order], length[order], item[order]
                before = part.column("matches")
                bounds = np.searchsorted(text, np.arange(len(part) + 1)).astype(np.int32)
                structs = pa.StructArray.from_arrays(
                    [
                        pa.array([items.names[i] for i in item], pa.string()),
                        pa.array((place - words.bounds[text]).astype(np.int32)),
                        pa.array(length.astype(np.int32)),
                    ],
                    fields=list(_MATCH_TYPE.value_type),
                )
                matches = pa.ListArray.from_arrays(bounds, structs)
                if any(len(x) for x in before):
                    matches = pa.array([a + b for a, b in zip(before.to_pylist(), matches.to_pylist(), strict=True)], _MATCH_TYPE)
                columns = {"id": part.column("id"), "text": part.column("text"), "matches": matches}
                if last:
                    del columns["text"]
                    columns |= {"n_words": pa.array(np.diff(words.bounds)), "n_hit": pa.array(_covered(matches))}
                yield pa.record_batch(columns)

    return match


def _covered(matches: pa.ListArray) -> np.ndarray:
    """How many words of each text lie inside a match."""
    covered = np.zeros(len(matches), np.int64)
    for i in np.flatnonzero(np.diff(matches.offsets.to_numpy())):
        end = 0
        for start, length in sorted((m["start"], m["length"]) for m in matches[int(i)].as_py()):
            covered[i] += max(0, start + length - max(start, end))
            end = max(end, start + length)
    return covered


def _collected(items: DataFrame, window: int) -> Benchmark:
    table = items.toArrow().combine_chunks()
    words = [split_words(*column_bytes(b.column("text"))) for b in table.to_batches()]
    bounds = np.concatenate([[0], *(np.diff(w.bounds) for w in words)]).cumsum()
    return Benchmark(
        table.column("item").to_pylist(),
        np.concatenate([np.zeros(0, np.uint64), *(w.hashes for w in words)]),
        bounds,
        window,
    )


def _benchmark_parts(spark: SparkSession, benchmark: DataFrame, window: int) -> Iterator:
    """The benchmark as broadcast parts of bounded size."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), "text").where("text is not null")
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    passes = max(1, -(-size // BENCHMARK_BYTES))
    for k in range(passes):
        part = items if passes == 1 else items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == k)
        yield spark.sparkContext.broadcast(_collected(part, window))


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", window: int = WINDOW) -> DataFrame:
    """Longest verbatim matches between every document and the benchmark.

    `docs` needs columns `key` (any type) and text, `benchmark` item_id and text. Returns
    a row per input row: id (the key), matches (item, first word in the document, number
    of words; an item without an id is named NULL), n_words and n_hit (words inside a match).
    """
    found = docs.select(F.col(key).alias("id"), "text", F.array().cast(MATCHES).alias("matches"))
    kind = found.schema["id"].dataType.simpleString()
    parts = list(_benchmark_parts(docs.sparkSession, benchmark, window))
    for k, part in enumerate(parts):
        last = k == len(parts) - 1
        columns = f"id {kind}, matches {MATCHES}, n_words bigint, n_hit bigint" if last else f"id {kind}, text string, matches {MATCHES}"
        found = found.mapInArrow(_matcher(part, last), columns)
    return found


def _holds_window(benchmark) -> Callable[[Column], Column]:
    @F.arrow_udf("boolean")
    def holds(text: pa.Array) -> pa.Array:
        items, found = benchmark.value, [np.zeros(0, bool)]
        depth = int(min(items.window, np.diff(items.bounds).max(initial=1)))
        for part in blocks(pa.record_batch({"text": text}), "text"):
            words = split_words(*column_bytes(part.column("text")))
            hit = np.zeros(len(part), bool)
            if len(words.hashes) and len(items.words):
                _, _, place, _ = _search(suffix_array(words, depth), items)
                hit[np.searchsorted(words.bounds, place, side="right") - 1] = True
            found.append(hit)
        return pa.array(np.concatenate(found))

    return holds


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """`docs` without the documents that hold a window of the benchmark.

    All columns are kept, whatever their names; only the texts are sent to Python. Repeated
    rows share their fate; NULL and empty texts stay.
    """
    for part in _benchmark_parts(docs.sparkSession, benchmark, window):
        docs = docs.where(~_holds_window(part)(F.col("text")))
    return docs


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document in `folder` repeats the benchmark there, and which items."""
    docs, benchmark = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark"))
    items = F.array_sort(F.array_distinct(F.filter(F.col("matches.item"), lambda i: i.isNotNull())))
    return benchmark_matches(docs, benchmark).select(
        F.col("id").alias("doc_id"),
        "n_words",
        "n_hit",
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.coalesce(F.array_max("matches.length"), F.lit(0)).alias("longest_match"),
    )
