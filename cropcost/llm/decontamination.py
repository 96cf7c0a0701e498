"""Find the passages of test items that occur verbatim in training documents.

Documents are read in shards of about a megabyte. Each shard gets a suffix
array over its words, and every suffix of every test item that begins a full
window is looked up in it by binary search, which gives all places where the
window occurs. Neighbouring windows join into the longest verbatim matches.

A suffix can only match if it begins with a run of words that all occur in
test items, so only such suffixes enter the array; nothing else is left out.
Test items are sent to the tasks in blocks of bounded size, one pass over the
documents for each block, so neither side has to be small.

Words are runs of letters, digits and characters beyond ASCII, with A-Z in
lower case. An item of fewer words than a window, but not none, is one window.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cropcost.llm import frames, textscan

WINDOW_WORDS = 13
#: A document is contaminated if at least one word in so many is in a match.
ONE_WORD_IN = 20
TEST_BLOCK_BYTES = 16 << 20

#: Symbols of 21 bits, three in a key.
_BITS, _PACKED = 21, 3
_TOP = (1 << _BITS) - 1

MATCH_TYPE = "struct<n_words:bigint,starts:array<bigint>,ends:array<bigint>,items:array<string>>"


@dataclass
class TestWindows:
    """The distinct windows of a block of test items, ready to be looked up."""

    vocabulary: np.ndarray  # sorted word hashes; symbol i + 1 is entry i
    low: np.ndarray  # packed keys of each window, the least of the suffixes it begins
    high: np.ndarray  # the same, the greatest
    lengths: np.ndarray
    first_item: np.ndarray  # bounds of each window's entries in items
    items: np.ndarray
    names: np.ndarray


def _keys(symbols: np.ndarray, at: np.ndarray, ends: np.ndarray, size: int, fill: int) -> np.ndarray:
    """Packed keys of ``size`` symbols from each place on; places from ``ends`` on count as ``fill``."""
    out = np.zeros((-(-size // _PACKED), len(at)), np.int64)
    for k in range(len(out) * _PACKED):
        there = at + k < ends if k < size else np.zeros(len(at), bool)
        symbol = np.where(there, symbols[np.minimum(at + k, len(symbols) - 1)], fill) if len(symbols) else fill
        out[k // _PACKED] = (out[k // _PACKED] << _BITS) | symbol
    return out


def test_windows(names: list[str], texts: list[str], size: int) -> TestWindows:
    scanned = textscan.texts_of(pa.array(texts, pa.large_string())).lower()
    words = textscan.spans(scanned, textscan.LETTER_OR_DIGIT)
    vocabulary, symbols = np.unique(textscan.hashes(scanned, words), return_inverse=True)
    if len(vocabulary) >= _TOP:
        raise ValueError("a block of test items has too many different words; use smaller blocks")
    symbols = symbols + 1
    _, at, bounds = textscan.windows(symbols.astype(np.uint64), words.first, size)
    owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
    ends = np.minimum(words.first[1:][owner], at + size)
    low, lengths = _keys(symbols, at, ends, size, 0), ends - at
    high = _keys(symbols, at, ends, size, _TOP)
    _, one, group = np.unique(np.vstack([low, lengths]), axis=1, return_index=True, return_inverse=True)
    order = np.argsort(group, kind="stable")
    return TestWindows(
        vocabulary, low[:, one], high[:, one], lengths[one],
        np.searchsorted(group[order], np.arange(len(one) + 1)), owner[order], np.array(names, object),
    )


def suffix_array(symbols: np.ndarray, ends: np.ndarray, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The places ``at`` in the order of the symbols that follow them, to a depth of ``size``, and their packed keys."""
    keys = _keys(symbols, at, ends, size, 0)
    order = np.lexsort(keys[::-1])
    return at[order], keys[:, order]


def _bisect(column: np.ndarray, values: np.ndarray, low: np.ndarray, high: np.ndarray, after: bool) -> np.ndarray:
    """For each value, where it belongs in its own range of ``column``, before or after equal ones."""
    low, high = low.copy(), high.copy()
    while (open_ := low < high).any():
        middle = (low + high) // 2
        there = column[np.minimum(middle, len(column) - 1)]
        right = open_ & ((there <= values) if after else (there < values))
        low[right] = middle[right] + 1
        left = open_ & ~right
        high[left] = middle[left]
    return low


def find(suffix_keys: np.ndarray, windows: TestWindows) -> tuple[np.ndarray, np.ndarray]:
    """For each window, the range of the suffix array in which every suffix begins with it."""
    n = suffix_keys.shape[1]
    low, high = np.zeros(len(windows.lengths), np.int64), np.full(len(windows.lengths), n, np.int64)
    for column, least, greatest in zip(suffix_keys, windows.low, windows.high, strict=True):
        low, high = _bisect(column, least, low, high, False), _bisect(column, greatest, low, high, True)
    return low, high


def _lists(values: np.ndarray, owner: np.ndarray, n: int, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(n + 1)), pa.int32()), pa.array(values, kind))


def match_shard(column: pa.Array, windows: TestWindows, size: int, known: pa.Array | None) -> pa.Array:
    """The matched word ranges and items of each text; ``known`` has those found with earlier blocks."""
    texts = textscan.texts_of(column).lower()
    words = textscan.spans(texts, textscan.LETTER_OR_DIGIT)
    n, n_words = len(texts), len(words)
    owner = words.owners
    edges = np.zeros(n_words + 1, np.int64)
    pairs = np.zeros((0, 2), np.int64)
    if n_words and len(windows.lengths):
        hashed = textscan.hashes(texts, words)
        found = np.searchsorted(windows.vocabulary, hashed)
        symbols = np.where(windows.vocabulary[np.minimum(found, len(windows.vocabulary) - 1)] == hashed, found + 1, 0)
        stop = np.where(symbols == 0, np.arange(n_words), n_words)
        stop = np.minimum(np.minimum.accumulate(stop[::-1])[::-1], words.first[1:][owner])
        at = np.flatnonzero(stop - np.arange(n_words) >= windows.lengths.min())
        places, keys = suffix_array(symbols, words.first[1:][owner[at]], at, size)
        low, high = find(keys, windows)
        count = high - low
        which = np.repeat(np.arange(len(count)), count)
        place = places[np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + low[which]]
        np.add.at(edges, place, 1)
        np.add.at(edges, place + windows.lengths[which], -1)
        texts_windows = np.unique(np.stack([owner[place], which], 1), axis=0)
        per = np.diff(windows.first_item)[texts_windows[:, 1]]
        item = windows.items[np.arange(per.sum()) - np.repeat(np.cumsum(per) - per, per) + np.repeat(windows.first_item[texts_windows[:, 1]], per)]
        pairs = np.unique(np.stack([np.repeat(texts_windows[:, 0], per), item], 1), axis=0)
    names = windows.names[pairs[:, 1]] if len(pairs) else np.array([], object)
    item_owner = pairs[:, 0]
    if known is not None:
        for part, sign in (("starts", 1), ("ends", -1)):
            old = known.field(part)
            np.add.at(edges, old.flatten().to_numpy(zero_copy_only=False) + np.repeat(words.first[:-1], old.value_lengths().to_numpy()), sign)
        old = known.field("items")
        names = np.concatenate([names, old.flatten().to_numpy(zero_copy_only=False)])
        item_owner = np.concatenate([item_owner, np.repeat(np.arange(n), old.value_lengths().to_numpy())])
        order = np.argsort(item_owner, kind="stable")
        names, item_owner = names[order], item_owner[order]
    inside = np.cumsum(edges[:-1]) > 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    edge = words.first[(words.first > 0) & (words.first < n_words)]
    begins[edge] = inside[edge]
    ends[edge - 1] = inside[edge - 1]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends)
    base = words.first[owner[starts]] if n_words else starts
    return pa.StructArray.from_arrays(
        [
            pa.array(words.counts, pa.int64()),
            _lists(starts - base, owner[starts], n, pa.int64()),
            _lists(stops + 1 - base, owner[starts], n, pa.int64()),
            _lists(names, item_owner, n, pa.string()),
        ],
        ["n_words", "starts", "ends", "items"],
    )


def add_matches(
    docs: DataFrame,
    tests: DataFrame,
    into: str,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window_words: int = WINDOW_WORDS,
    block_bytes: int = TEST_BLOCK_BYTES,
) -> DataFrame:
    """Append struct ``into`` to every document: its number of words, the word ranges
    (from 0, end not included) that lie in test windows, and the items that they come from.

    A null text has no words. Test items without id or text are left out;
    repeated ones count once. All other columns pass through.
    """
    tests = tests.select(F.col(item_id).cast("string").alias("item"), F.col(item_text).alias("text")).dropna()
    n_blocks = max(1, -(-2 * frames.total_bytes(tests, "text") // block_bytes))
    kind = docs.sparkSession.createDataFrame([], f"m {MATCH_TYPE}").schema["m"].dataType
    for block in range(n_blocks):
        # A block is bounded by block_bytes, or is a single longer item.
        part = tests if n_blocks == 1 else tests.where(F.pmod(F.xxhash64("item", "text"), F.lit(n_blocks)) == block)
        rows = part.distinct().collect()
        windows = docs.sparkSession.sparkContext.broadcast(
            test_windows([r["item"] for r in rows], [r["text"] for r in rows], window_words)
        )
        earlier = into if block else None

        def match(batch: pa.RecordBatch, windows=windows, earlier=earlier) -> pa.Array:
            return match_shard(batch.column(text), windows.value, window_words, batch.column(earlier) if earlier else None)

        step = frames.free_name(docs, into + "_next") if block else into
        docs = frames.add_by_texts(docs, text, step, kind, match)
        if block:
            docs = docs.drop(into).withColumnRenamed(step, into)
    return docs


def hit_words(matches: str) -> Column:
    """The number of words that lie in a match."""
    return F.aggregate(
        F.arrays_zip(F.col(matches)["starts"].alias("a"), F.col(matches)["ends"].alias("b")),
        F.lit(0).cast("bigint"),
        lambda total, span: total + span["b"] - span["a"],
    )


def is_contaminated(matches: str, one_word_in: int = ONE_WORD_IN) -> Column:
    hit = hit_words(matches)
    return (hit > 0) & (hit * one_word_in >= F.col(matches)["n_words"])


def contamination_report(docs: DataFrame, tests: DataFrame, doc_id: str = "doc_id", **options) -> DataFrame:
    """Per document: words, words in matches, the items matched and a digest of them, and whether it is contaminated."""
    text = options.get("text", "text")
    found = add_matches(docs.select(F.col(doc_id), F.col(text)), tests, "matches", **options)
    items = F.array_sort(F.array_distinct(F.col("matches")["items"]))
    return found.select(
        F.col(doc_id),
        F.col("matches")["n_words"].alias("n_words"),
        hit_words("matches").alias("n_hit"),
        F.size(items).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        is_contaminated("matches").alias("contaminated"),
        F.col("matches")["starts"].alias("match_starts"),
        F.col("matches")["ends"].alias("match_ends"),
        items.alias("items"),
    )


def remove_contaminated(docs: DataFrame, tests: DataFrame, text: str = "text", **options) -> DataFrame:
    """The documents that are not contaminated, with their columns as they are."""
    into = frames.free_name(docs, "matches")
    return add_matches(docs, tests, into, text=text, **options).where(~is_contaminated(into)).drop(into)
