"""Find all documents whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

1. Equal word sequences are grouped first; one text stands for its copies.
2. Chosen-path join: every text has a sketch of ``COORDINATES`` min-hashes. A
   run splits the texts on randomly chosen coordinates, so that texts with the
   same value there meet. One shuffle takes every text to its buckets of all
   runs, and a task then goes on by itself. Small buckets are compared at once.
   In larger ones every text is compared with one of them, the pivot. If they
   are much alike, which splitting would not part, texts are compared with all
   others until those left hang together anyway; else the bucket is split again
   and again, until no large bucket is left. This is repeated until two texts at
   the threshold meet with the target recall at the depth that was reached.
3. Texts that met and look similar form loose groups. Within these, the exact
   similarity of all pairs is computed from the whole texts, in blocks of
   bounded size, and only counts and one link per text leave a block.

The result has one row per document, so large groups never become pairs of rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropcost.config import cut_lineage
from cropcost.llm import frames, textscan
from cropcost.llm.components import connected_components

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RECALL = 0.99
COORDINATES = 128
SMALL_BUCKET = 128
#: Texts of a bucket that one task takes at once. Larger ones are dealt out in pairs of blocks.
BUCKET_BLOCK = 16_384
#: Sketches may differ from the true similarity by so much; the exact comparison follows.
SLACK = 0.12
#: From this average agreement with the pivot on, splitting a bucket saves too little.
DENSE = 0.5
BLOCK_TEXTS = 1024
BLOCK_BYTES = 8 << 20

_rng = np.random.default_rng(20240229)
_SALT = _rng.integers(0, 1 << 32, COORDINATES, np.uint32)
_FACTOR = _rng.integers(0, 1 << 31, COORDINATES, np.uint32) * np.uint32(2) + np.uint32(1)
_PLACE = _rng.integers(0, 1 << 63, COORDINATES, np.uint64)


def runs_needed(similarity: float, recall: float, depth: int = 1) -> int:
    """How many runs let two texts of this similarity share a bucket at ``depth`` with probability ``recall``."""
    apart = 0.0
    for _ in range(depth):
        apart = (1 - (1 - apart) / (similarity * COORDINATES)) ** (similarity * COORDINATES)
    return math.ceil(math.log(1 - recall) / math.log(apart))


def _shingles(column: pa.Array) -> tuple[textscan.Texts, textscan.Spans, np.ndarray, np.ndarray, np.ndarray]:
    texts = textscan.texts_of(column).lower()
    words = textscan.spans(texts, textscan.LETTER_OR_DIGIT)
    hashed = textscan.hashes(texts, words)
    shingles, _, bounds = textscan.windows(hashed, words.first, SHINGLE_WORDS)
    return texts, words, hashed, shingles, bounds


def sketch(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit digests of each text's words, and its min-hashes; texts without words have digests of their bytes."""
    texts, words, hashed, shingles, bounds = _shingles(column)
    n = len(texts)
    nth = (np.arange(len(words)) - np.repeat(words.first[:-1], words.counts)).astype(np.uint64)
    digests = np.zeros((n, 2), np.uint64)
    some = np.flatnonzero(words.counts)
    for k, odd in enumerate((0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)):
        if len(some):
            digests[some, k] = np.add.reduceat(textscan.mix(hashed + (nth + np.uint64(1)) * np.uint64(odd)), words.first[some])
    none = np.flatnonzero(words.counts == 0)
    raw = textscan.hashes(texts, textscan.Spans(texts.starts[:-1][none], texts.starts[1:][none], none))
    digests[none] = np.stack([raw, np.zeros_like(raw)], 1)
    least = np.zeros((n, COORDINATES), np.uint32)
    if len(some):
        short = (shingles >> np.uint64(32)).astype(np.uint32)
        for k in range(COORDINATES):
            value = (short ^ _SALT[k]) * _FACTOR[k]
            value ^= value >> np.uint32(15)
            least[some, k] = np.minimum.reduceat(value, bounds[some])
    return digests, least


def _binary(rows: np.ndarray) -> pa.Array:
    """One binary value per row of a matrix."""
    ends = np.arange(len(rows) + 1, dtype=np.int32) * (rows.shape[1] * rows.itemsize)
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(rows))])


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, COORDINATES)


def split(least: np.ndarray, keys: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """The buckets below bucket ``keys[i]`` that text i falls in: (text, new key) pairs."""
    limit = np.uint64(int(2**64 / (similarity * COORDINATES)))
    drawn = textscan.mix(textscan.mix(least.astype(np.uint64) + _PLACE) ^ keys[:, None])
    text, place = np.nonzero(drawn < limit)
    return text, textscan.mix(drawn[text, place] + np.uint64(1))


def first_buckets(least: np.ndarray, runs: int, similarity: float) -> pa.Array:
    """The buckets of each text after the first split of every run."""
    found = [split(least, np.full(len(least), textscan.mix(np.array([run + 1], np.uint64))[0]), similarity) for run in range(runs)]
    text, key = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.argsort(text, kind="stable")
    bounds = np.searchsorted(text[order], np.arange(len(least) + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(bounds, key[order].view(np.int64))


def _groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables of whole groups from batches that are sorted by ``key``; small groups come several at a time."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        last = int(np.searchsorted(keys, keys[-1]))
        if held and held[-1].column(key)[0].as_py() == keys[-1] == keys[0]:
            held.append(batch)
            continue
        yield pa.Table.from_batches([*held, batch.slice(0, last)] if held or last else [batch.slice(0, 0)])
        held = [batch.slice(last)]
    if held:
        yield pa.Table.from_batches(held)


def _by_group(rows: DataFrame, key: str, run: Callable[[pa.Table], dict[str, np.ndarray]], schema: str) -> DataFrame:
    """Run a function over whole groups, in tasks that each take many."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _groups(batches, key):
            if table.num_rows:
                yield pa.RecordBatch.from_pydict({k: pa.array(v) for k, v in run(table).items()})

    return frames.map_batches(rows.repartition(key).sortWithinPartitions(key), each, schema)


def _pairs_in_small_buckets(least: np.ndarray, key: np.ndarray, text: np.ndarray, least_alike: float) -> np.ndarray:
    """Pairs of texts that share a bucket and whose sketches agree enough; ``key`` is sorted."""
    pairs, distance = [np.zeros((0, 2), np.int64)], 1
    while len(at := np.flatnonzero(key[distance:] == key[:-distance])):
        for part in np.array_split(at, len(at) // 65536 + 1):
            a, b = text[part], text[part + distance]
            alike = (least[a] == least[b]).mean(1) >= least_alike
            pairs.append(np.stack([a[alike], b[alike]], 1))
        distance += 1
    return np.concatenate(pairs)


def _least_tied(n: int, pairs: np.ndarray) -> np.ndarray:
    """For each of n texts, the first one that pairs tie it to."""
    label = np.arange(n)
    a, b = pairs.T
    while True:
        least = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], least)
        np.minimum.at(new, label[b], least)
        new = np.minimum(new, new[new])
        if (new == label).all():
            return label
        label = new


def _ties_of_dense_bucket(least: np.ndarray, text: np.ndarray, least_alike: float) -> np.ndarray:
    """Pairs that tie all texts of a bucket together which a comparison of all pairs would.

    A text is done once it has been compared with all others. When those that
    aren't done hang together, no more comparison could tie anything.
    """
    own, label, done = least[text], np.arange(len(text)), np.zeros(len(text), bool)
    pairs, at = [], 0
    while True:
        hit = np.flatnonzero((own == own[at]).mean(1) >= least_alike)
        pairs.append(np.stack([np.full(len(hit), text[at]), text[hit]], 1))
        label[np.isin(label, label[hit])] = label[at]
        done[at] = True
        names, sizes = np.unique(label[~done], return_counts=True)
        if len(names) < 2:
            return np.concatenate(pairs)
        at = int(np.flatnonzero(~done & (label != names[sizes.argmax()]))[0])


def ties(least: np.ndarray, key: np.ndarray, similarity: float, recall: float) -> np.ndarray:
    """Pairs that tie together the texts of each bucket whose sketches agree; row i lies in bucket ``key[i]``, in order."""
    least_alike, pairs = similarity - SLACK, []

    def visit(key: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compare what can be compared; returns the rows of buckets that have to be split."""
        starts = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        sizes = np.diff(np.append(starts, len(key)))
        small = np.repeat(sizes <= SMALL_BUCKET, sizes)
        pairs.append(_pairs_in_small_buckets(least, key[small], text[small], least_alike))
        left = np.zeros(len(key), bool)
        for a, n in zip(starts[sizes > SMALL_BUCKET], sizes[sizes > SMALL_BUCKET], strict=True):
            own = text[a : a + n]
            pivot = own[n // 2]
            alike = (least[own] == least[pivot]).mean(1)
            if alike.mean() >= DENSE:
                pairs.append(_ties_of_dense_bucket(least, own, least_alike))
                continue
            hit = own[alike >= least_alike]
            pairs.append(np.stack([np.full(len(hit), pivot), hit], 1))
            # Texts with the same sketch as the pivot are done, since it has met the others for them.
            left[a : a + n] = alike < 1
        return key[left], text[left]

    large = visit(key, np.arange(len(key)))
    run, depth = 0, 1
    while len(large[0]) and run < runs_needed(similarity, recall, depth):
        run += 1
        rows, reached = (textscan.mix(large[0] + np.uint64(run)), large[1]), 0
        while len(rows[0]):
            reached += 1
            at, new = split(least[rows[1]], rows[0], similarity)
            text = rows[1][at]
            order = np.lexsort((text, new))
            rows = visit(new[order], text[order])
        depth = max(depth, reached)
    return np.concatenate(pairs)


def loose_links(texts: DataFrame, similarity: float, recall: float) -> DataFrame:
    """Pairs (a, b) that tie all texts together which may be similar; ``texts`` has node, sketch and keys."""

    def compare(table: pa.Table) -> dict[str, np.ndarray]:
        node, key = table["node"].to_numpy(), table["key"].to_numpy().view(np.uint64)
        label = _least_tied(len(node), ties(_matrix(table["sketch"].combine_chunks()), key, similarity, recall))
        tied = node[label] != node
        return {"a": node[label][tied], "b": node[tied]}

    rows = texts.select(F.explode("keys").alias("group"), "node")
    met = _blocks(rows.withColumn("bytes", F.lit(0)), BUCKET_BLOCK).select("key", "node").join(texts.select("node", "sketch"), "node")
    return _by_group(met, "key", compare, "a bigint, b bigint")


def exact_links(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """Which pairs of sets are similar enough, as a matrix."""
    size = np.array([len(s) for s in sets], np.float32)
    owner = np.repeat(np.arange(len(sets)), size.astype(int))
    values, shingle, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = np.flatnonzero(uses > 1)
    column = np.full(len(values), -1)
    column[shared] = np.arange(len(shared))
    column = column[shingle]
    common, width = np.zeros((len(sets), len(sets)), np.float32), 4096
    for at in range(0, len(shared), width):
        inside = (column >= at) & (column < at + width)
        part = np.zeros((len(sets), min(width, len(shared) - at)), np.float32)
        part[owner[inside], column[inside] - at] = 1
        common += part @ part.T
    union = size[:, None] + size[None, :] - common
    alike = common >= similarity * union - 1e-3
    np.fill_diagonal(alike, False)
    return alike


def compare_texts(table: pa.Table, similarity: float) -> dict[str, np.ndarray]:
    """Per text of each group or pair of blocks: its links, and the least text it hangs together with."""
    key, node, block, within, whole = (table[c].to_numpy() for c in ("key", "node", "block", "within", "whole"))
    links, root = np.zeros(len(node), np.int64), node.copy()
    edges = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
    for a, b in zip(edges, np.append(edges[1:], len(key)), strict=True):
        sets = []
        for part in textscan.chunks(iter(table.slice(a, b - a).select(["text"]).combine_chunks().to_batches()), "text"):
            *_, shingles, bounds = _shingles(part.column("text"))
            sets += [np.unique(shingles[x:y]) for x, y in zip(bounds, bounds[1:], strict=False)]
        alike = exact_links(sets, similarity)
        # A pair of different blocks only counts what lies between them.
        links[a:b] = (alike & (within[a] | (block[a:b, None] != block[None, a:b]))).sum(1)
        root[a:b] = node[a:b][_least_tied(b - a, np.argwhere(np.triu(alike)))]
    return {"node": node, "links": links, "root": root, "whole": whole}


def _blocks(members: DataFrame, block_texts: int, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Deal (group, node, bytes) out to keys under which every two texts of a group meet exactly once, apart from their own
    block. Groups of one are left out."""
    parts = F.greatest(F.ceil(F.count(F.lit(1)) / block_texts), F.ceil(F.sum("bytes") / block_bytes), F.lit(1))
    sizes = members.groupBy("group").agg(parts.cast("int").alias("blocks"), F.count(F.lit(1)).alias("members"))
    dealt = members.join(sizes.where("members > 1").drop("members"), "group")
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    others = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1), lambda o: F.struct(F.least("block", o).alias("x"), F.greatest("block", o).alias("y"))
    )
    met = dealt.select("group", "node", "block", "blocks", F.explode(others).alias("pair"))
    within = (F.col("pair.x") == F.col("pair.y")).alias("within")
    return met.select("node", "block", within, (F.col("blocks") == 1).alias("whole"), F.xxhash64("group", "pair.x", "pair.y").alias("key"))


def near_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    similarity: float = SIMILARITY,
    recall: float = RECALL,
    block_texts: int = BLOCK_TEXTS,
) -> DataFrame:
    """Per document: ``class_id``, the least id among all documents that links tie it to;
    ``n_links``, how many different texts are similar to its own; and ``n_copies``,
    how many documents have the same words, itself included.

    Texts without words are copies if their bytes are equal, and have no links.
    A null text is an empty one. Ids are whole numbers; rows without id are
    left out, and rows with the same id count as one document.
    """
    source = docs.select(F.col(doc_id).cast("bigint").alias("id"), F.col(text).alias("text")).where("id is not null")

    # Buckets that a pair misses here are lost to all that follows, so few may be.
    runs = runs_needed(similarity, 1 - (1 - recall) / 10)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in textscan.chunks(batches, "text"):
            digests, least = sketch(batch.column("text"))
            yield pa.RecordBatch.from_pydict({
                "id": batch.column("id"), "d1": digests[:, 0].view(np.int64), "d2": digests[:, 1].view(np.int64),
                "bytes": np.diff(textscan.texts_of(batch.column("text")).starts), "sketch": _binary(least.astype(np.uint8)),
                "keys": first_buckets(least, runs, similarity),
            })

    kinds = "id bigint, d1 bigint, d2 bigint, bytes bigint, sketch binary, keys array<bigint>"
    scanned = cut_lineage(frames.map_batches(source, scan, kinds))
    least = F.struct("id", "bytes", "sketch", "keys")
    copies = cut_lineage(
        scanned.groupBy("d1", "d2").agg(F.count(F.lit(1)).alias("n_copies"), F.min_by(least, "id").alias("least")).select(
            "d1", "d2", "n_copies", F.col("least.id").alias("node"), "least.bytes", "least.sketch", "least.keys"
        )
    )
    texts = copies.where("d2 != 0").select("node", "bytes", "sketch", "keys")
    groups = connected_components(loose_links(texts, similarity, recall)).select(F.col("component").alias("group"), "node")
    dealt = cut_lineage(_blocks(groups.join(texts.select("node", "bytes"), "node"), block_texts))
    members = dealt.select(F.col("node").alias("id")).distinct()
    texts = frames.flag_members(source, "id", members, "grouped").where("grouped").drop("grouped")
    texts = texts.join(members, "id", "left_semi").dropDuplicates(["id"])
    compared = cut_lineage(
        _by_group(
            dealt.join(texts.withColumnRenamed("id", "node"), "node"), "key",
            lambda t: compare_texts(t, similarity), "node bigint, links bigint, root bigint, whole boolean",
        )
    )
    links = compared.groupBy("node").agg(F.sum("links").alias("n_links"))
    # Groups of one block are settled; in larger ones, what hangs together in each pair of blocks is tied together.
    settled = compared.where("whole").select("node", F.col("root").alias("component"))
    others = compared.where("not whole").select(F.col("node").alias("a"), F.col("root").alias("b"))
    classes = settled.unionByName(connected_components(others))
    facts = copies.select("d1", "d2", "node", "n_copies").join(links, "node", "left").join(classes, "node", "left")
    return scanned.select("id", "d1", "d2").join(facts, ["d1", "d2"]).select(
        F.col("id").alias(doc_id),
        F.coalesce("component", "node").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        "n_copies",
    )


def keep_one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The documents without near copies, and one of each class of them; all columns as they are.

    Rows without id stay.
    """
    found = near_duplicates(docs, doc_id, text, **options)
    extra, flag = frames.free_name(docs, "extra"), frames.free_name(docs, "flag")
    gone = cut_lineage(found.where(F.col(doc_id) != F.col("class_id")).select(F.col(doc_id).cast("bigint").alias(extra)))
    # Most documents are known to stay, and only the others are shuffled.
    named = docs.withColumn(extra, F.col(doc_id).cast("bigint"))
    flagged = frames.flag_members(named, extra, gone, flag)
    doubtful = flagged.where(flag).join(gone, extra, "left_anti")
    return flagged.where(~F.col(flag)).unionByName(doubtful).select(*docs.columns)
