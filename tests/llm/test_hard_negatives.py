"""Hard negatives against a search over all pairs, on made-up vectors."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from cropcost.llm import hard_negatives


def all_pairs(rows, is_anchor):
    usable = [
        (i, label, [math.floor(256 * x) for x in v]) for i, v, label in rows
        if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)
    ]
    out = []
    for a, (anchor, own, vector) in enumerate(usable):
        if not is_anchor(anchor):
            continue
        scored = [(-sum(x * y for x, y in zip(vector, v)), i, label) for b, (i, label, v) in enumerate(usable) if a != b]
        scored.sort(key=lambda s: s[:2])
        for positive, p, _ in [s for s in scored if s[2] == own][:5]:
            fits = [s for s in scored if s[2] != own and -30 * positive <= -100 * s[0] <= -90 * positive][:10]
            out += [(anchor, p, rank, n, -positive, -score) for rank, (score, n, _) in enumerate(fits, 1)]
    return sorted(out)


def mined(spark, rows):
    schema = "vec_id bigint, embedding array<float>, label int, row string, score int"
    df = spark.createDataFrame([(*r, "kept", 0) for r in rows], schema).repartition(3)
    return sorted(map(tuple, hard_negatives.mine(df, F.col("vec_id") % 5 == 0).collect()))


def test_random_and_clustered_vectors(spark):
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(6, 12))
    vectors = [centres[i % 6] * draw.uniform(0.2, 3) + draw.normal(size=12) * 0.05 for i in range(220)]
    vectors += list(draw.normal(size=(60, 12)))
    rows = [(i, [float(np.float32(x)) for x in v], int(draw.integers(3))) for i, v in enumerate(vectors)]
    # Ties, repeated rows, and rows that take no part.
    rows += [(300 + i, rows[3][1], i % 2) for i in range(30)] + rows[:4] + [(0, [0.0] * 12, 1), (500, [], 1), (505, [1.0], 0)]
    rows += [(600, None, 1), (605, [1.0, None], 1), (610, [math.nan] * 12, 1), (615, [math.inf], 2), (620, [1.0] * 12, None)]
    want = all_pairs(rows, lambda i: i % 5 == 0)
    assert len(want) > 500
    assert mined(spark, rows) == want


def test_narrow_ranges_lose_nothing():
    """A bucket of clustered rows, where the sorted lists exclude most rows."""
    draw = np.random.default_rng(1)
    centres = np.eye(16)[:8]
    vectors = np.floor(256 * (np.repeat(centres, 100, 0) + draw.normal(size=(800, 16)) * 0.01)).astype(np.int64)
    bucket = hard_negatives.Bucket(np.arange(800), np.arange(800), np.zeros(800, np.int64), vectors)
    n = 40
    scores = vectors[:n] @ vectors.T
    np.fill_diagonal(scores, -1)
    table = pa.table({
        "row": np.arange(n), "label": np.zeros(n, np.int64), "vector": pa.array(vectors[:n].tolist()),
        "least": np.full(n, 60_000), "greatest": np.full(n, 1 << 40),
    })
    searches = hard_negatives.Searches(table, 16, 7, True)
    low, _ = searches._feasible(bucket, np.arange(n))
    assert low[:, 0].min() > 0.5
    searches.visit(bucket)
    want = [sorted(((-s, i) for i, s in enumerate(row) if s >= 60_000))[:7] for row in scores]
    assert [tuple(x) for x in searches.found] == [(i, -s, j) for i, found in enumerate(want) for s, j in found]


def test_no_rows(spark):
    assert mined(spark, []) == []
    assert mined(spark, [(5, [1.0], 1)]) == []
