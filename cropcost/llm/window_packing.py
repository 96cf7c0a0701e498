"""Pack documents into training sequences in their order, cutting where it costs least.

The token ids of a task's documents form one stream, each document closed with
an end id. Sequences are windows of that stream. A window may end after a
document for nothing, after a sentence for a small penalty, and within a long
sentence for a larger one. Dynamic programming over these places finds the
windows whose padding and penalties are least in sum. Padding grows evenly as a
window gets shorter, so the best window start for every end comes from a
monotone queue. Windows whose length is a power of two need no padding; they
are looked up beside the queue.

A task plans one block of text at a time and fixes all but the last windows of
it, so its memory doesn't grow with its input. Nothing is shuffled, and
documents that lie next to each other stay together.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from cropcost.llm import byte_pairs, frames, textscan

SEQUENCE_TOKENS = 2048
#: Padding tokens that a cut is worth.
AFTER_SENTENCE = 32
WITHIN_SENTENCE = 128
#: And one more sequence, so that short ones aren't made for nothing.
PER_SEQUENCE = 8
#: Where no sentence ends for so many tokens, a window may end within it.
LONG_SENTENCE = 64
#: Windows at the end of a block that are planned anew with the next one.
PLANNED_AGAIN = 16


#: 1 for letters, 2 for digits, 3 for apostrophes, 4 for other visible characters; 0 for white space and all beyond ASCII.
_KINDS = np.array([1 if chr(b).isalpha() else 2 if chr(b).isdigit() else 3 if b == 0x27 else 4 for b in range(0x80)] + [0] * 0x80, np.uint8)
_KINDS[~textscan.NOT_SPACE] = 0
#: Pairs of neighbours of which the second begins a token whatever stands around: letters end before anything else, digits
#: stand alone, and only an apostrophe may belong to the letters after it.
_BEGINS_TOKEN = np.zeros((5, 5), bool)
_BEGINS_TOKEN[1, 2:] = _BEGINS_TOKEN[2, 1:] = _BEGINS_TOKEN[4, 1:3] = _BEGINS_TOKEN[3, 2] = True


class WordEncoder(byte_pairs.Encoder):
    """Encodes texts word by word, by a ``tokenizers`` file whose tokens never reach across white space."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(definition)
        tokenizer.encode_special_tokens = True
        self._encode = lambda word: tokenizer.encode(word, add_special_tokens=False).ids
        self._forget()

    def encode_words(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The ids of all texts; where each word's begin; the index of each text's first word; and which words end a sentence."""
        texts = textscan.texts_of(column).lower()
        words, data = textscan.spans(texts, textscan.NOT_SPACE), texts.data
        if not len(words):
            return np.zeros(0, np.uint32), np.zeros(1, np.int64), words.first, np.zeros(0, bool)
        visible, kind = textscan.NOT_SPACE[data], _KINDS[data]
        cut = np.zeros(len(data), bool)
        cut[1:] = _BEGINS_TOKEN[kind[:-1], kind[1:]]
        cut[words.starts] = True
        begins = np.flatnonzero(cut)
        offsets = np.append(np.cumsum(visible)[begins] - 1, visible.sum())
        pieces = pa.Array.from_buffers(pa.large_binary(), len(begins), [None, pa.py_buffer(offsets), pa.py_buffer(data[visible])])
        distinct = pieces.dictionary_encode()
        number = self._numbers(distinct.dictionary.to_pylist())[distinct.indices.to_numpy()]
        sizes = self._bounds[number + 1] - self._bounds[number]
        total = np.concatenate([[0], np.cumsum(sizes)])
        ids = self._ids[np.arange(total[-1]) + np.repeat(self._bounds[number] - total[:-1], sizes)]
        return ids, total[np.append(np.searchsorted(begins, words.starts), len(begins))], words.first, ends_sentence(data, words)


@lru_cache(maxsize=2)
def word_encoder(definition: str) -> WordEncoder:
    """One encoder per worker and vocabulary, kept from task to task."""
    return WordEncoder(definition)


def ends_sentence(data: np.ndarray, words: textscan.Spans) -> np.ndarray:
    """Words that end in a full stop, a question or exclamation mark, closing quotes or brackets left aside, or a line."""
    padded = np.concatenate([np.zeros(3, np.uint8), data, np.full(1, 0x20, np.uint8)])
    last, before, third, after = (padded[words.ends + k] for k in (2, 1, 0, 3))
    stops, closing = np.frombuffer(b".!?", np.uint8), np.frombuffer(b"\"')]", np.uint8)
    wide = (third == 0xE3) & (before == 0x80) & (last == 0x82)  # the ideographic full stop
    return np.isin(last, stops) | (np.isin(last, closing) & np.isin(before, stops)) | (after == 0x0A) | wide


def choose_windows(places: np.ndarray, penalties: np.ndarray, capacity: int, per_sequence: int = PER_SEQUENCE) -> list[int]:
    """The indices of ``places`` at which windows end, at the least sum of padding and penalties.

    ``places`` are the increasing stream positions at which a window may end,
    at most ``capacity`` apart; the first one is where the stream begins.
    """
    begins, ends = [], []
    for power in range(capacity.bit_length()):
        wanted = places - (1 << power)
        found = np.minimum(np.searchsorted(places, wanted), len(places) - 1)
        hit = np.flatnonzero(places[found] == wanted)
        begins.append(found[hit])
        ends.append(hit)
    end = np.concatenate(ends)
    order = np.argsort(end, kind="stable")
    unpadded = np.concatenate(begins)[order].tolist()
    bounds = np.searchsorted(end[order], np.arange(len(places) + 1)).tolist()

    at, fine = places.tolist(), (penalties + per_sequence).tolist()
    cost, previous = [0] * len(at), [0] * len(at)
    queue = deque([(at[0], 0, 0)])  # (cost plus position, index, position), the cheapest first
    for j in range(1, len(at)):
        here = at[j]
        while queue[0][2] < here - capacity:
            queue.popleft()
        best, from_, _ = queue[0]
        best += capacity - here
        for i in unpadded[bounds[j] : bounds[j + 1]]:
            if cost[i] < best:
                best, from_ = cost[i], i
        cost[j], previous[j] = best + fine[j], from_
        best = cost[j] + here
        while queue and queue[-1][0] >= best:
            queue.pop()
        queue.append((best, j, here))
    chosen, j = [], len(at) - 1
    while j:
        chosen.append(j)
        j = previous[j]
    return chosen[::-1]


class Stream:
    """The part of a task's token stream that has no windows yet."""

    def __init__(self, names: pa.Array, capacity: int, end_id: int):
        self.capacity, self.end_id, self.sequences = capacity, end_id, 0
        self.names = names  # of the documents that are in it
        self.begins = np.zeros(0, np.int64)  # where they begin; negative if their beginning has left
        self.sizes = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)
        self.places = np.zeros(1, np.int64)
        self.penalties = np.zeros(1, np.int64)

    def add(self, names: pa.Array, ids: np.ndarray, words: np.ndarray, first: np.ndarray, stops: np.ndarray) -> None:
        """Append documents, given as their words."""
        n, had = len(names), len(self.ids)
        begins = words[first[:-1]] + np.arange(n)
        ends = words[first[1:]] + np.arange(1, n + 1)
        stream = np.full(len(ids) + n, self.end_id, np.uint32)
        keep = np.ones(len(stream), bool)
        keep[ends - 1] = False
        stream[keep] = ids
        owner = np.repeat(np.arange(n), np.diff(first))
        after = words[1:] + owner
        sentence = after[stops & (after < ends[owner] - 1) & (after > begins[owner])]
        places = np.union1d(ends, sentence)
        gaps = np.diff(places, prepend=0)
        extra = (gaps - 1) // LONG_SENTENCE
        nth = np.arange(extra.sum()) - np.repeat(np.cumsum(extra) - extra, extra)
        inner = np.repeat(places - gaps, extra) + (nth + 1) * LONG_SENTENCE
        every = np.concatenate([places, inner])
        penalties = np.concatenate([np.where(np.isin(places, ends), 0, AFTER_SENTENCE), np.full(len(inner), WITHIN_SENTENCE)])
        order = np.argsort(every, kind="stable")
        self.names = pa.concat_arrays([self.names, names])
        self.begins = np.concatenate([self.begins, begins + had])
        self.sizes = np.concatenate([self.sizes, ends - begins])
        self.ids = np.concatenate([self.ids, stream])
        self.places = np.concatenate([self.places, every[order] + had])
        self.penalties = np.concatenate([self.penalties, penalties[order]])

    def take(self, keep: int) -> tuple[pa.Array, list[tuple]]:
        """Plan windows and remove all but the last ``keep``: the documents and facts of their pieces."""
        chosen = choose_windows(self.places, self.penalties, self.capacity)
        chosen = chosen[: max(0, len(chosen) - keep)]
        if not chosen:
            return self.names.slice(0, 0), []
        last = chosen[-1]
        bounds = np.concatenate([[0], self.places[chosen]])
        upto = int(bounds[-1])
        edges = np.unique(np.concatenate([bounds, self.begins[(self.begins > 0) & (self.begins < upto)]]))
        document = np.searchsorted(self.begins, edges[:-1], "right") - 1
        window = np.searchsorted(bounds, edges[:-1], "right") - 1
        facts = []
        for begin, end, d, w in zip(edges[:-1].tolist(), edges[1:].tolist(), document, window, strict=True):
            own = self.ids[begin:end]
            facts.append((begin - self.begins[d], end - begin, zlib.crc32(own.astype("<u4").tobytes()), self.sizes[d], self.sequences + w, begin - bounds[w], own))
        names = self.names.take(pa.array(document))
        self.sequences += len(chosen)
        rest = int(np.searchsorted(self.begins + self.sizes, upto, "right"))
        self.names, self.begins, self.sizes = self.names.slice(rest), self.begins[rest:] - upto, self.sizes[rest:]
        self.ids, self.places, self.penalties = self.ids[upto:], self.places[last:] - upto, self.penalties[last:]
        return names, facts


def pack_in_order(
    docs: DataFrame,
    vocabulary: str,
    end_id: int = 1,
    capacity: int = SEQUENCE_TOKENS,
    doc_id: str = "doc_id",
    text: str = "text",
    keep_ids: bool = False,
) -> DataFrame:
    """One row per piece of a document: where it begins, its length, and its sequence and place there.

    ``vocabulary`` is the content of a ``tokenizers`` JSON file whose tokens
    don't reach across white space. Sequences are padded to ``capacity``, a
    power of two, unless their length is a power of two itself. A null or empty
    text is the end id alone. Repeated rows are packed as often as they come.
    With ``keep_ids`` the rows carry their token ids too.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task, stream = word_encoder(definition.value).encode_words, TaskContext.get().partitionId(), None

        def taken(keep: int) -> pa.RecordBatch:
            names_, facts = stream.take(keep)
            columns = list(zip(*facts, strict=True)) or [[]] * 7
            columns[4] = [(task << 33) + int(s) for s in columns[4]]
            arrays = [pa.array(np.array(c, np.int64)) for c in columns[:6]]
            if keep_ids:
                arrays.append(pa.array(columns[6], pa.list_(pa.int32())))
            return pa.RecordBatch.from_arrays([names_, *arrays], names)

        for batch in textscan.chunks(batches, text):
            if stream is None:
                stream = Stream(batch.column(doc_id).slice(0, 0), capacity, end_id)
            stream.add(batch.column(doc_id), *encode(batch.column(text)))
            yield taken(PLANNED_AGAIN)
        if stream is not None:
            yield taken(0)

    definition = docs.sparkSession.sparkContext.broadcast(vocabulary)
    facts = "start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint"
    kinds = T.StructType([
        T.StructField("doc_id", docs.schema[doc_id].dataType), *T.StructType.fromDDL(facts + ", ids array<int>" * keep_ids).fields,
    ])
    names = kinds.fieldNames()
    return frames.map_batches(docs.select(doc_id, text), run, kinds)
