"""Count the unigram tokens of whole texts, with the work shared between words that begin alike.

A unigram vocabulary splits a word into the pieces with the greatest sum of
scores. Each batch of texts puts its distinct words into a trie, and the best
score of every prefix is computed once, level by level for all words at a
time: the best way to reach a node ends with one of the pieces that end there.
The counts at the words' last nodes are then added up per document. Nothing is
shuffled, and memory is bounded by a batch.

Words are runs of characters other than white space, with a word mark in
front. Long ones are taken apart where no piece reaches across, which does not
change their best split. A byte that no piece covers is a token
of its own. Of equally good splits, the one with the fewest tokens counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from cropcost.llm import frames, textscan

WORD_MARK = "▁".encode()
#: Words of more bytes are taken apart first.
LONG_WORD = 240
#: Scores are whole numbers, so that sums can be compared exactly.
SCORE_UNIT = 1 << 16


def zipf_scores(pieces: list[bytes]) -> dict[bytes, int]:
    """Log-probabilities for pieces that are only known in the order of their frequency: the n-th has a share of 1 / n."""
    total = np.log((1 / np.arange(1, len(pieces) + 1)).sum())
    out: dict[bytes, int] = {}
    for rank, piece in enumerate(pieces, 1):
        out.setdefault(piece, round(-(np.log(rank) + total) * SCORE_UNIT))
    return out


class Unigram:
    """Piece scores, found by the hash of a piece's bytes."""

    def __init__(self, scores: dict[bytes, int]):
        pieces = textscan.texts_of(pa.array(list(scores), pa.binary()).cast(pa.large_binary()).view(pa.large_string()))
        self.lengths = sorted(set(np.diff(pieces.starts).tolist()))
        hashed = textscan.hashes(pieces, textscan.Spans(pieces.starts[:-1], pieces.starts[1:], np.arange(len(pieces) + 1)))
        order = np.argsort(hashed)
        self.hashes, self.scores = hashed[order], np.fromiter(scores.values(), np.int64)[order]
        self.unknown = int(self.scores.min()) - 10 * SCORE_UNIT
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[hashed & np.uint64((1 << 20) - 1)] = True

    def _find(self, hashed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the hashes are those of pieces, and of which ones."""
        hit = np.flatnonzero(self.maybe[hashed & np.uint64((1 << 20) - 1)])
        found = np.minimum(np.searchsorted(self.hashes, hashed[hit]), len(self.hashes) - 1)
        exact = self.hashes[found] == hashed[hit]
        return hit[exact], found[exact]

    def counts(self, words: pa.Array) -> np.ndarray:
        """The number of tokens of each word; words are distinct."""
        long = pc.greater(pc.binary_length(words), LONG_WORD).to_numpy(zero_copy_only=False)
        if not long.any():
            return self._counts(words)
        out = np.empty(len(words), np.int64)
        out[~long] = self._counts(words.filter(pa.array(~long)))
        parts, first = self._apart(words.filter(pa.array(long)))
        distinct = parts.dictionary_encode()
        out[long] = textscan.span_sums(self._counts(distinct.dictionary)[distinct.indices.to_numpy()], first)
        return out

    def _apart(self, words: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """The parts of words between places that no piece reaches across, and the index of each word's first part."""
        texts = textscan.texts_of(words.view(pa.large_string()))
        prefix, n = textscan.PrefixHashes(texts), len(texts.data)
        across = np.zeros(n + 1, np.int64)
        for length in self.lengths:
            if 1 < length <= n:
                start = np.arange(n - length + 1)
                start = start[self._find(prefix.between(start, start + length))[0]]
                across[start + 1] += 1
                across[start + length] -= 1
        apart = np.cumsum(across) == 0
        apart[texts.starts] = True
        edges = np.flatnonzero(apart)
        parts = pa.Array.from_buffers(pa.large_binary(), len(edges) - 1, [None, pa.py_buffer(edges), pa.py_buffer(texts.data)])
        return parts, np.searchsorted(edges, texts.starts)

    def _counts(self, words: pa.Array) -> np.ndarray:
        order = pc.array_sort_indices(words).to_numpy()
        texts = textscan.texts_of(words.take(pa.array(order)).view(pa.large_string()))
        prefix = textscan.PrefixHashes(texts)
        start, size = texts.starts[:-1], np.diff(texts.starts)
        n, deepest = len(size), int(size.max(initial=0))
        # For every depth that a piece can reach back to: the best score and count of each word's prefix.
        score, count = {0: np.zeros(n, np.int64)}, {0: np.zeros(n, np.int64)}
        shared = np.append(False, np.ones(max(n - 1, 0), bool))[:n]  # with the word before
        out, place = np.zeros(n, np.int64), np.arange(n)
        for depth in range(1, deepest + 1):
            there = size >= depth
            shared &= there
            shared[1:] &= there[:-1]
            if 2 * np.count_nonzero(there) < len(there):  # go on with the words that do
                start, size, shared, place = start[there], size[there], shared[there], place[there]
                for table in (score, count):
                    table.update({k: v[there] for k, v in table.items()})
                there = there[there]
            byte = texts.data[np.minimum(start + depth - 1, len(texts.data) - 1)]
            shared[1:] &= byte[1:] == byte[:-1]
            node = np.flatnonzero(there & ~shared)
            best, fewest = score[depth - 1][node] + self.unknown, count[depth - 1][node] + 1
            for length in self.lengths:
                if length > depth:
                    break
                hashed = prefix.between(start[node] + depth - length, start[node] + depth)
                hit, found = self._find(hashed)
                new = score[depth - length][node[hit]] + self.scores[found]
                tokens = count[depth - length][node[hit]] + 1
                better = (new > best[hit]) | ((new == best[hit]) & (tokens < fewest[hit]))
                best[hit[better]], fewest[hit[better]] = new[better], tokens[better]
            # Words that share the node take over what its first word has.
            of = np.maximum(np.cumsum(there & ~shared) - 1, 0)
            score[depth], count[depth] = best[of], fewest[of]
            done = size == depth
            out[place[done]] = count[depth][done]
            for table in (score, count):
                table.pop(depth - self.lengths[-1], None)
        result = np.empty(n, np.int64)
        result[order] = out
        return result


def count_tokens(docs: DataFrame, scores: dict[bytes, int], doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: its words and its tokens; 0 for null, empty and blank texts."""
    shared = docs.sparkSession.sparkContext.broadcast(scores)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Unigram(shared.value)
        for batch in textscan.chunks(batches, text):
            texts = textscan.texts_of(batch.column(text))
            words = textscan.spans(texts, textscan.NOT_SPACE)
            # Words and the white space between them tile the bytes; every second entry is a word.
            edges = np.append(np.stack([words.starts, words.ends], 1).ravel(), len(texts.data)).astype(np.int64)
            tiles = pa.Array.from_buffers(pa.large_binary(), len(edges) - 1, [None, pa.py_buffer(edges), pa.py_buffer(texts.data)])
            distinct = tiles.take(pa.array(np.arange(0, len(edges) - 1, 2))).dictionary_encode()
            marked = pc.binary_join_element_wise(pa.scalar(WORD_MARK, pa.large_binary()), distinct.dictionary, pa.scalar(b"", pa.large_binary()))
            tokens = model.counts(marked)[distinct.indices.to_numpy()] if len(words) else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(doc_id), pa.array(words.counts), pa.array(textscan.span_sums(tokens, words.first))], names
            )

    kinds = T.StructType([
        T.StructField("doc_id", docs.schema[doc_id].dataType), *T.StructType.fromDDL("n_words bigint, n_tokens bigint").fields,
    ])
    names = kinds.fieldNames()
    return frames.map_batches(docs.select(doc_id, text), run, kinds)
