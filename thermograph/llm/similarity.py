"""Links between sets of high Jaccard similarity, found by MinHash banding.

Sets that share a band value meet in a bucket and are compared in full. A large
bucket is cut into blocks and every pair of blocks becomes a cell of its own,
so no task holds a whole bucket. A cell reports how many links each member has
and a spanning tree of them, never the pairs, so the output grows with the
members and not with their square.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 256


def cells(signed: DataFrame, block: int = BLOCK) -> DataFrame:
    """Rows (id, bands, band, bucket, low, high, part): the comparisons each set takes part in.

    ``signed`` has a unique bigint id and its band values. Buckets with the same
    members in several bands are compared once, in the first of them.
    """
    rows = signed.select("id", F.posexplode("bands").alias("band", "bucket"))
    buckets = rows.groupBy("band", "bucket").agg(
        F.count("*").alias("n"), F.sum(F.xxhash64("id").cast("decimal(38,0)")).alias("members"),
        F.min("id").alias("first")).where("n > 1")
    once = buckets.groupBy("members", "n", "first").agg(F.min(F.struct("band", "bucket")).alias("at")) \
        .select("at.band", "at.bucket", F.ceil(F.col("n") / block).cast("int").alias("blocks"))
    part = F.pmod(F.xxhash64("id", F.lit(7)), F.col("blocks")).cast("int")
    placed = rows.join(once, ["band", "bucket"]).withColumn("part", part) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return placed.select("id", "band", "bucket", F.least("part", "other").alias("low"),
                         F.greatest("part", "other").alias("high"), "part")


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Number of common elements of every pair of sorted sets."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values, code, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[code] > 1
    column = (np.cumsum(count > 1) - 1)[code[shared]]
    owner, width = owner[shared], int((count > 1).sum())
    common = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for k in range(0, width, 8192):
        a, b = np.searchsorted(column, [k, k + 8192])
        has = np.zeros((len(sets), min(8192, width - k)), np.float32)
        has[owner[a:b], column[a:b] - k] = 1
        common += has @ has.T
    return common


def compare_cell(ids, parts, bands, sets, band: int, threshold: float) -> list[tuple[int, int, int]]:
    """(id, links, root) of each member with a link that no earlier band finds."""
    common, sizes = overlaps(sets), np.array([len(s) for s in sets], np.float32)
    # in whole numbers: common >= t * union, with room for rounding only
    linked = common * (1 + threshold) >= threshold * (sizes[:, None] + sizes[None, :]) - 1e-3
    if parts.min() != parts.max():
        linked &= parts[:, None] != parts[None, :]
    x, y = np.nonzero(np.triu(linked, 1))
    if not len(x):
        return []
    fresh = ~(bands[x, :band] == bands[y, :band]).any(axis=1)
    x, y = x[fresh], y[fresh]
    links = np.bincount(x, minlength=len(ids)) + np.bincount(y, minlength=len(ids))
    root = np.arange(len(ids))
    while True:  # smallest member reachable over the links
        before = root.copy()
        np.minimum.at(root, x, root[y])
        np.minimum.at(root, y, root[x])
        root = root[root]
        if (root == before).all():
            break
    return [(int(ids[i]), int(links[i]), int(ids[root[i]])) for i in np.flatnonzero(links)]


def links(members: DataFrame, threshold: float) -> DataFrame:
    """Rows (id, links, root) of compared cells.

    ``members`` has the columns of :func:`cells` with ``bands`` and ``grams``,
    the sorted set as little-endian 64-bit integers. An id may occur in many
    rows: its links add up, and its roots are edges of the link graph.
    """
    key = ["band", "bucket", "low", "high"]

    def compare(batches):
        held = None
        for batch in batches:
            batch = batch if held is None else pd.concat([held, batch], ignore_index=True)
            names = batch[key].to_numpy()
            starts = np.concatenate(([0], np.flatnonzero((names[1:] != names[:-1]).any(axis=1)) + 1))
            held = batch.iloc[starts[-1]:]
            yield from cell_rows(batch, starts)
        if held is not None and len(held):
            yield from cell_rows(held.reset_index(drop=True), np.array([0, len(held)]))

    def cell_rows(batch, starts):
        out = []
        for a, b in zip(starts[:-1], starts[1:]):
            if b - a > 1:
                cell = batch[a:b]
                out += compare_cell(cell["id"].to_numpy(), cell["part"].to_numpy(), np.stack(cell["bands"].to_list()),
                                    [np.frombuffer(g, "<u8") for g in cell["grams"]], int(cell["band"].iloc[0]),
                                    threshold)
        yield pd.DataFrame(out, columns=["id", "links", "root"])

    return members.repartition(*key).sortWithinPartitions(*key, "id") \
        .mapInPandas(compare, "id long, links long, root long")
