"""Pack tokenised documents into fixed-length training sequences by best fit.

Documents are encoded, closed with an end id, and cut only where they are
longer than a sequence. Packing goes in synchronous steps, from the longest
pieces to the shortest. In a step, all pieces of one length look for the
smallest gaps that still take them; the first pieces by rank take the first
gaps, pieces without a gap open new sequences, and the gaps shrink. This is
best fit in decreasing order.

Pieces of one length are alike, and so are gaps of one size. The steps
therefore work on run lengths: how many pieces have each length, and which
range of sequences has each gap. Both lists are bounded by the length of a
sequence, whatever the corpus. Each piece then finds its own place from its
rank among the pieces of its length, which the tasks count side by side, so
no length gathers in one task.
"""

from __future__ import annotations

import bisect
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cropcost.config import cut_lineage
from cropcost.llm import byte_pairs, frames, textscan

SEQUENCE_TOKENS = 2048


def piece_bounds(n_tokens: int, capacity: int) -> list[int]:
    """Where the pieces of a document begin, and its end: full sequences, the remainder first."""
    return [0, *range(n_tokens % capacity or capacity, n_tokens, capacity), n_tokens]


def tokenized_pieces(
    docs: DataFrame, vocabulary: str, end_id: int, capacity: int, doc_id: str, text: str, keep_ids: bool
) -> DataFrame:
    """One row per piece; ``task`` and ``nth`` tell it from the other pieces of its length."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, seen = byte_pairs.encoder(definition.value).encode, np.zeros(capacity + 1, np.int64)
        task = TaskContext.get().partitionId()
        for batch in textscan.chunks(batches, text):
            ids, first = encode(batch.column(text), end_id)
            rows, owner = [], []
            for i, (begin, end) in enumerate(zip(first[:-1].tolist(), first[1:].tolist(), strict=True)):
                bounds = piece_bounds(end - begin, capacity)
                for piece, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False)):
                    own = ids[begin + a : begin + b]
                    rows.append((piece, a, b - a, zlib.crc32(own.astype("<u4").tobytes()), task, int(seen[b - a]), own if keep_ids else None))
                    owner.append(i)
                    seen[b - a] += 1
            columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), [pa.int32(), *[pa.int64()] * 5, pa.list_(pa.int32())], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(doc_id).take(pa.array(owner)), *columns], names)

    definition = docs.sparkSession.sparkContext.broadcast(vocabulary)
    kinds = T.StructType([
        T.StructField("doc_id", docs.schema[doc_id].dataType),
        *T.StructType.fromDDL(
            "piece int, start bigint, length bigint, ids_crc32 bigint, task bigint, nth bigint, ids array<int>"
        ).fields,
    ])
    names = kinds.fieldNames()
    return frames.map_batches(docs.select(doc_id, text), run, kinds)


@dataclass
class Places:
    """Runs of equal pieces and where they go.

    Row i covers the pieces of ``length[i]`` from rank ``rank[i]`` on, up to
    the next row: ``per[i]`` to a sequence, from sequence ``sequence[i]`` and
    ``offset[i]`` on.
    """

    length: np.ndarray
    rank: np.ndarray
    sequence: np.ndarray
    per: np.ndarray
    offset: np.ndarray


def best_fit(counts: dict[int, int], capacity: int) -> Places:
    """Place ``counts[length]`` pieces of each length, longest first, each in the smallest gap that takes it."""
    gaps: dict[int, list[tuple[int, int]]] = {}  # size: ranges of sequences, as (first, number)
    sizes: list[int] = []  # sorted
    rows, opened = [], 0

    def leave(gap: int, first: int, number: int) -> None:
        if gap and number:
            if gap not in gaps:
                bisect.insort(sizes, gap)
            gaps.setdefault(gap, []).append((first, number))

    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0

        def fill(first: int, number: int, gap: int) -> int:
            """Put what is left of this length into ``number`` sequences; returns how many it has touched."""
            nonlocal left, rank
            per = gap // length
            used = min(number, -(-left // per))
            placed = min(left, used * per)
            rows.append((length, rank, first, per, capacity - gap))
            full, rest = divmod(placed, per)
            leave(gap - per * length, first, full)
            if rest:
                leave(gap - rest * length, first + full, 1)
            left, rank = left - placed, rank + placed
            return used

        for gap in sizes[bisect.bisect_left(sizes, length) :]:
            while left and gap in gaps:
                first, number = gaps[gap].pop()
                if not gaps[gap]:
                    del gaps[gap]
                    sizes.remove(gap)
                used = fill(first, number, gap)
                leave(gap, first + used, number - used)
            if not left:
                break
        if left:
            opened += fill(opened, left, capacity)
    table = np.array(rows, np.int64).reshape(-1, 5)
    return Places(*table[np.lexsort((table[:, 1], table[:, 0]))].T)


def pack(
    docs: DataFrame,
    vocabulary: str,
    end_id: int = 0,
    capacity: int = SEQUENCE_TOKENS,
    doc_id: str = "doc_id",
    text: str = "text",
    keep_ids: bool = False,
) -> DataFrame:
    """One row per piece of a document: where it begins, its length, and its sequence and place there.

    ``vocabulary`` is the content of a ``tokenizers`` JSON file. A null or
    empty text is the end id alone. Repeated rows are packed as often as they
    come. With ``keep_ids`` the rows carry their token ids too.
    """
    pieces = cut_lineage(tokenized_pieces(docs, vocabulary, end_id, capacity, doc_id, text, keep_ids))
    counts = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    # At most one row per possible length.
    totals = counts.groupBy("length").agg(F.sum("n").alias("n")).collect()
    places = docs.sparkSession.sparkContext.broadcast(best_fit({r["length"]: r["n"] for r in totals}, capacity))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        p = places.value
        most = int(p.rank.max(initial=0)) + 1
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            row = np.searchsorted(p.length * most + p.rank, length * most + np.minimum(rank, most - 1), "right") - 1
            nth = rank - p.rank[row]
            found = [p.sequence[row] + nth // p.per[row], p.offset[row] + nth % p.per[row] * length]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *map(pa.array, found)], names)

    ranked = pieces.join(ranks, ["length", "task"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * keep_ids, (F.col("earlier") + F.col("nth")).alias("rank")
    )
    kinds = T.StructType([*ranked.schema.fields[:-1], *T.StructType.fromDDL("sequence_id bigint, offset bigint").fields])
    names = kinds.fieldNames()
    return frames.map_batches(ranked, place, kinds)
