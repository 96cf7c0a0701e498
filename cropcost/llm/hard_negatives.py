"""Mine hard negatives: for an anchor and each of its positives, the closest rows of other labels that are clearly less close.

Rows are sorted by the length of their vectors and dealt out in that order, so
that every task holds a few length buckets. In a bucket each coordinate has a
sorted list of the values that it takes in the rows, scaled to length one. If a
row is to reach a score, its value in a coordinate must lie within a range that
follows from the anchor's own value there. The ranges of the anchor's largest
coordinates cut slices out of the sorted lists, the slices are intersected, and
only what remains is scored. Where no range excludes much, the whole bucket is
scored with one matrix product. All scores are exact integers.

The score to reach rises as a task finds better rows. It begins with what a
first search over one row in ``SEED_SHARE`` has found, which also keeps the
number of rows that tasks return apart from their number.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cropcost.config import cut_lineage
from cropcost.llm import frames

BUCKET_ROWS = 4096
FOCUS_COORDINATES = 4
SEED_SHARE = 16
#: Vectors of searches that are sent to the tasks at once; more are sent in turn.
SEARCH_BYTES = 32 << 20
SEARCHES_AT_ONCE = 256
#: A slice of a sorted list with a larger share of the bucket than this excludes too little to be worth intersecting.
WIDE = 0.25
_NONE = np.iinfo(np.int64).min
_ALL = np.iinfo(np.int64).max


def _matrix(column: pa.ChunkedArray | pa.Array, dims: int) -> np.ndarray:
    """One row per vector; shorter ones end in zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes, values = np.diff(column.offsets.to_numpy()), column.flatten().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), dims), np.int64)
    out[np.arange(dims) < sizes[:, None]] = values
    return out


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of the rows of two integer matrices; floating-point arithmetic is used where it is exact."""
    largest = [float(np.abs(m.astype(np.float64)).max(initial=0)) for m in (a, b)]
    if a.shape[1] * largest[0] * largest[1] < 2**53:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return a @ b.T


@dataclass
class Bucket:
    """Rows of similar length and, per coordinate, their order by its value."""

    row: np.ndarray
    identity: np.ndarray
    label: np.ndarray
    vectors: np.ndarray

    def __post_init__(self) -> None:
        lengths = np.sqrt((self.vectors.astype(np.float64) ** 2).sum(1))
        self.longest = lengths.max()
        self.unit = self.vectors / np.maximum(lengths, 1)[:, None]
        self.order = np.argsort(self.unit, axis=0)
        self.sorted = np.take_along_axis(self.unit, self.order, 0)


class Searches:
    """Searches for the best ``most`` rows with scores from ``least`` to ``greatest``, and what they have found so far."""

    def __init__(self, table: pa.Table, dims: int, most: int, same_label: bool):
        self.row, self.label, self.least, self.greatest = (table[c].to_numpy() for c in ("row", "label", "least", "greatest"))
        self.vectors, self.most, self.same_label = _matrix(table["vector"], dims), most, same_label
        self.length = np.sqrt((self.vectors.astype(np.float64) ** 2).sum(1))
        self.unit = self.vectors / np.maximum(self.length, 1)[:, None]
        self.focus = np.argsort(-np.abs(self.unit), axis=1, kind="stable")[:, :FOCUS_COORDINATES]
        self.found = np.zeros((0, 3), np.int64)  # search, score, identity; the best first in each search
        self.to_reach = self.least.copy()

    def _feasible(self, bucket: Bucket, searches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of values that rows must have in the focus coordinates of each search, from the angle they may have."""
        with np.errstate(divide="ignore", invalid="ignore"):
            angle = self.to_reach[searches] / (self.length[searches] * bucket.longest)
        own = np.take_along_axis(self.unit[searches], self.focus[searches], 1)
        angle = np.clip(angle, 0, 1)[:, None]
        middle, reach = own * angle, np.sqrt((1 - angle**2) * np.maximum(1 - own**2, 0)) + 1e-9
        # Narrower angles count too, so a range goes on to 1 or -1 if the search's own value lies that far out.
        # A score of zero or less is reached by vectors of any direction.
        free = (self.to_reach[searches] <= 0)[:, None]
        return np.where(free | (-own >= angle), -np.inf, middle - reach), np.where(free | (own >= angle), np.inf, middle + reach)

    def _candidates(self, bucket: Bucket, at: int, low: np.ndarray, high: np.ndarray, slices: np.ndarray, tight: int) -> np.ndarray:
        """Rows in the tightest slice whose values lie in the other ranges too."""
        rows = bucket.order[slices[tight, 0] : slices[tight, 1], self.focus[at, tight]]
        for k, coordinate in enumerate(self.focus[at]):
            if k != tight:
                value = bucket.unit[rows, coordinate]
                rows = rows[(value >= low[k]) & (value <= high[k])]
        return rows

    def visit(self, bucket: Bucket) -> None:
        reachable = (self.to_reach <= 0) | (self.to_reach <= self.length * bucket.longest * (1 + 1e-9))
        searches = np.flatnonzero(reachable & (self.least <= self.greatest))
        if not len(searches):
            return
        low, high = self._feasible(bucket, searches)
        slices = np.zeros((*low.shape, 2), np.int64)
        focus = self.focus[searches]
        for coordinate in np.unique(focus):
            where = focus == coordinate
            slices[where, 0] = np.searchsorted(bucket.sorted[:, coordinate], low[where], "left")
            slices[where, 1] = np.searchsorted(bucket.sorted[:, coordinate], high[where], "right")
        width = slices[:, :, 1] - slices[:, :, 0]
        tight = width.argmin(1) if width.shape[1] else np.zeros(len(searches), np.int64)
        narrow = width.min(1, initial=len(bucket.row)) <= WIDE * len(bucket.row)
        for i in np.flatnonzero(narrow):
            rows = self._candidates(bucket, searches[i], low[i], high[i], slices[i], int(tight[i]))
            if len(rows):
                self._score(bucket, searches[i : i + 1], rows)
        wide = searches[~narrow]
        for at in range(0, len(wide), SEARCHES_AT_ONCE):
            self._score(bucket, wide[at : at + SEARCHES_AT_ONCE], slice(None))

    def _score(self, bucket: Bucket, searches: np.ndarray, rows: np.ndarray | slice) -> None:
        """Score these rows exactly and keep the best."""
        _, first, which = np.unique(self.row[searches], return_index=True, return_inverse=True)
        scores = _products(self.vectors[searches[first]], bucket.vectors[rows])[which]
        fits = (bucket.label[rows] == self.label[searches, None]) == self.same_label
        fits &= (scores >= self.to_reach[searches, None]) & (scores <= self.greatest[searches, None])
        fits &= bucket.row[rows] != self.row[searches, None]
        if scores.shape[1] > self.most:
            scores[~fits] = _NONE
            fits &= scores >= np.partition(scores, -self.most, axis=1)[:, -self.most, None]
        at, row = np.nonzero(fits)
        if not len(at):
            return
        new = np.stack([searches[at], scores[at, row], bucket.identity[rows][row]], 1)
        touched = np.isin(self.found[:, 0], searches)
        merged = np.concatenate([self.found[touched], new])
        merged = merged[np.lexsort((merged[:, 2], -merged[:, 1], merged[:, 0]))]
        begin = np.searchsorted(merged[:, 0], merged[:, 0])
        rank = np.arange(len(merged)) - begin
        merged = merged[rank < self.most]
        self.found = np.concatenate([self.found[~touched], merged])
        last = merged[np.flatnonzero((rank[rank < self.most]) == self.most - 1)]
        self.to_reach[last[:, 0]] = np.maximum(self.to_reach[last[:, 0]], last[:, 1])


def _scan(rows: DataFrame, searches: DataFrame, dims: int, most: int, same_label: bool) -> DataFrame:
    """Per search and task, the best rows that the task holds: (search, score, identity)."""
    number = max(1, math.ceil(searches.count() * dims * 8 / SEARCH_BYTES))
    found = []
    for block in range(number):
        table = searches.where(F.pmod(F.xxhash64("search"), F.lit(number)) == block).toArrow()
        sent = rows.sparkSession.sparkContext.broadcast(table)

        def run(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            looking = Searches(sent.value, dims, most, same_label)
            for batch in batches:
                for at in range(0, batch.num_rows, BUCKET_ROWS):
                    part = batch.slice(at, BUCKET_ROWS)
                    looking.visit(Bucket(*(part.column(c).to_numpy() for c in ("row", "identity", "label")), _matrix(part.column("vector"), dims)))
            search, score, identity = looking.found.T
            yield pa.RecordBatch.from_pydict({
                "search": sent.value["search"].to_numpy()[search], "score": np.ascontiguousarray(score), "identity": np.ascontiguousarray(identity),
            })

        found.append(cut_lineage(frames.map_batches(rows, run, "search bigint, score bigint, identity bigint")))
    return reduce(DataFrame.unionByName, found)


def _best(rows: DataFrame, searches: DataFrame, dims: int, most: int, same_label: bool) -> DataFrame:
    """The best ``most`` rows of each search, ranked from 1: higher scores first, then smaller identities."""
    ranked = Window.partitionBy("search").orderBy(F.desc("score"), "identity")
    some = rows.where(F.pmod(F.xxhash64("row"), F.lit(SEED_SHARE)) == 0)
    some = some.coalesce(max(1, rows.rdd.getNumPartitions() // SEED_SHARE))
    seeds = _scan(some, searches, dims, most, same_label).withColumn("rank", F.row_number().over(ranked))
    seeds = seeds.where(F.col("rank") == most).select("search", F.col("score").alias("reached"))
    raised = searches.join(seeds, "search", "left").withColumn("least", F.greatest("least", "reached")).drop("reached")
    found = _scan(rows, cut_lineage(raised), dims, most, same_label)
    return found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= most)


def mine(
    rows: DataFrame,
    is_anchor: Column,
    n_positives: int = 5,
    n_negatives: int = 10,
    least_percent: int = 30,
    greatest_percent: int = 90,
    scale: int = 256,
    identity: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """Per anchor and positive, up to ``n_negatives`` rows of other labels, ranked from 1.

    Components are multiplied by ``scale`` and rounded down, and the score of
    two rows is the inner product of the results. Positives are an anchor's
    ``n_positives`` best rows of its own label. A negative's score lies between
    ``least_percent`` and ``greatest_percent`` of the positive's. Of equal
    scores, the smaller identity comes first.

    Rows without identity, label or vector, or with a component that is null or
    not finite, take no part. Repeated rows count as rows of their own, so one
    may be the other's positive. Vectors may differ in length: missing
    components are 0. Scores must fit in 64 bits.
    """
    whole = F.transform(vector, lambda x: F.floor(F.lit(scale) * x.cast("double")))
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = rows.where(F.col(identity).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & sound)
    plain = usable.select(
        F.monotonically_increasing_id().alias("row"), F.col(identity).cast("bigint").alias("identity"),
        F.xxhash64(label).alias("label"), whole.alias("vector"), is_anchor.alias("anchor"),
    )
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    # The row number is written before the rows are dealt out by length, so that it stays the same.
    plain = cut_lineage(plain).withColumn("length", length)
    dealt = cut_lineage(plain.repartitionByRange(F.desc("length"), "row").sortWithinPartitions(F.desc("length"), "row"))
    dims = dealt.agg(F.max(F.size("vector")).alias("dims")).first()["dims"] or 1
    rows_by_length = dealt.select("row", "identity", "label", "vector")

    anchors = dealt.where("anchor").select("row", "identity", "label", "vector")
    every = anchors.select(F.col("row").alias("search"), "row", "label", "vector", F.lit(_NONE).alias("least"), F.lit(_ALL).alias("greatest"))
    positives = _best(rows_by_length, every, dims, n_positives, same_label=True)
    positives = cut_lineage(
        positives.select(F.col("search").alias("row"), F.col("identity").alias("positive_id"), F.col("score").alias("positive_score"))
    )
    bands = positives.where("positive_score >= 0").select("row", "positive_score").distinct().select(
        F.monotonically_increasing_id().alias("search"), "row", "positive_score",
        F.expr(f"({least_percent} * positive_score + 99) div 100").alias("least"),
        F.expr(f"({greatest_percent} * positive_score) div 100").alias("greatest"),
    )
    bands = cut_lineage(bands.join(anchors, "row"))
    searches = bands.select("search", "row", "label", "vector", "least", "greatest")
    negatives = _best(rows_by_length, searches, dims, n_negatives, same_label=False)
    asked = bands.select("search", "row", "positive_score", F.col("identity").alias("anchor_id"))
    return negatives.join(asked, "search").join(positives, ["row", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", F.col("identity").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
