"""Mixing sources to target weights with exact block quotas.

Every source's documents are hashed into a fixed number of blocks. Weights turn
into word targets, targets into block quotas, and a splitting tree deals each
source's quota to the output shards: every node draws how many blocks of each
source go left from the multivariate hypergeometric distribution, so all leaves
together hold exactly the quota. Each shard then receives its own blocks of the
source's random order, and documents are shuffled inside the shard by hash.

Only per-source and per-block totals are gathered, and their number does not
depend on how many documents there are. Defined results for unusual rows: a
null source is a source of its own and comes last; a null or empty text has
size 0 and is taken as often as its block; repeated rows fall into one block
and are taken alike; an empty table gives an empty mix; extra columns are kept.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermograph.llm.text import WHITE_SPACE, table, unused_name

WEIGHTS = (3.0, 1.0, 2.0)
BLOCKS = 4096  # per source, so a quota is met to about 1/4096 of the source
SHARD_WORDS = 50_000_000


def size_in_words(text: Column) -> Column:
    """Number of words of a text, 0 for null."""
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), "")).cast("long")


def word_targets(sizes: list[int], weights: list[float], share: float = 1.5, most: float = 2.0) -> list[float]:
    """Words to take from each source: ``share`` of all words by weight, none above ``most`` times its size.

    What a capped source cannot take is shared again among the others by weight.
    """
    left, open_sources = share * sum(sizes), set(range(len(sizes)))
    targets = [0.0] * len(sizes)
    while open_sources:
        total = sum(weights[i] for i in open_sources)
        full = {i for i in open_sources if left * weights[i] / total > most * sizes[i]}
        if not full:
            for i in open_sources:
                targets[i] = left * weights[i] / total
            break
        for i in full:
            targets[i] = most * sizes[i]
        left -= sum(targets[i] for i in full)
        open_sources -= full
    return targets


def _seed(*parts) -> int:
    return int.from_bytes(hashlib.sha256(repr(parts).encode()).digest()[:8], "big")


def choose_blocks(sizes: np.ndarray, target: float, order: np.ndarray) -> np.ndarray:
    """How often to take each block so that the words taken come closest to ``target``.

    Whole passes over the source come first; the rest is filled in ``order``
    with every block that still fits, and one more if that ends nearer.
    """
    total = int(sizes.sum())
    passes = int(target // total) if total else 1
    times, left = np.full(len(sizes), passes), target - passes * total
    spare = []
    for i in order:
        if sizes[i] <= left:
            times[i] += 1
            left -= sizes[i]
        else:
            spare.append(i)
    if spare and passes < 2:
        nearest = min(spare, key=lambda i: sizes[i])
        if sizes[nearest] - left < left:
            times[nearest] += 1
    return times


def split_quotas(quotas: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """Deal each source's blocks to ``shards`` shards (rows) by a hypergeometric splitting tree."""
    out = np.zeros((shards, len(quotas)), dtype=np.int64)
    nodes = [(0, shards, quotas.astype(np.int64))]
    while nodes:
        first, n, held = nodes.pop()
        if n == 1:
            out[first] = held
            continue
        half = n // 2
        draw = np.random.default_rng(_seed(seed, first, n))
        left = draw.multivariate_hypergeometric(held, int(held.sum()) * half // n, method="marginals")
        nodes += [(first, half, left), (first + half, n - half, held - left)]
    return out


def plan_blocks(blocks: DataFrame, weights=WEIGHTS, seed: int = 17, shard_words: int = SHARD_WORDS) -> DataFrame:
    """Per (source, block): source totals, target, and the shards that take the block.

    ``blocks`` has (source, block, words), at most ``BLOCKS`` rows a source.
    """
    names = blocks.groupBy("source").agg(F.sum("words").alias("words"), F.count("*").alias("n")).collect()
    names.sort(key=lambda r: (r.source is None, (r.source or "").encode("utf-8")))
    sizes = [r.words for r in names]
    targets = word_targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))])
    shards = max(1, round(sum(targets) / shard_words))
    plan = {r.source: (size, target) for r, size, target in zip(names, sizes, targets)}

    def choose(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("block").reset_index(drop=True)
        name = None if pd.isna(group.source[0]) else group.source[0]
        size, target = plan[name]
        order = np.random.default_rng(_seed(seed, name)).permutation(len(group))
        times = choose_blocks(group.words.to_numpy(), target, order)
        return group.assign(source_size=size, target=float(target), times=times, place=np.argsort(order))

    chosen = blocks.groupBy("source").applyInPandas(
        choose, "source string, block int, words long, source_size long, target double, times int, place int")
    if shards == 1:
        return chosen.withColumn("shards", F.array_repeat(F.lit(0), F.col("times")))
    quotas = {r.source: r.quota for r in chosen.groupBy("source").agg(F.sum("times").alias("quota")).collect()}
    dealt = split_quotas(np.array([quotas[r.source] for r in names]), shards, seed)
    starts = {r.source: np.cumsum(dealt[:, i]) for i, r in enumerate(names)}

    def deal(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("place").reset_index(drop=True)
        name = None if pd.isna(group.source[0]) else group.source[0]
        most, held = int(group.times.max()), [[] for _ in range(len(group))]
        draws = [i for k in range(most) for i in np.flatnonzero(group.times.to_numpy() > k)]
        for i, shard in zip(draws, np.searchsorted(starts[name], np.arange(len(draws)), side="right")):
            held[i].append(int(shard))
        return group.assign(shards=held)

    return chosen.groupBy("source").applyInPandas(deal, chosen.schema.simpleString()[7:-1].replace(":", " ")
                                                  + ", shards array<int>")


def mix(documents: DataFrame, weights=WEIGHTS, seed: int = 17, shard_words: int = SHARD_WORDS,
        id_column: str = "doc_id") -> DataFrame:
    """Every document with a struct column ``mix``: size, source_size, target and the shards that take it.

    A document appears in ``mix.shards`` once for each copy the mix takes.
    """
    name = unused_name(documents, "mix")
    block = F.pmod(F.xxhash64(F.lit(seed), F.col(id_column)), F.lit(BLOCKS)).cast("int")
    sized = documents.withColumn(name, F.struct(size_in_words(F.col("text")).alias("size"), block.alias("block")))
    totals = sized.groupBy("source", F.col(f"{name}.block").alias("block")) \
        .agg(F.sum(f"{name}.size").alias("words"))
    plan = plan_blocks(totals, weights, seed, shard_words).select(
        F.col("source").alias("plan_source"), F.col("block").alias("plan_block"),
        F.struct("source_size", "target", "shards").alias("plan"))
    left, right = sized.alias("d"), plan.alias("p")
    joined = left.join(right, F.col("d.source").eqNullSafe(F.col("p.plan_source"))
                       & (F.col(f"d.{name}.block") == F.col("p.plan_block")))
    return joined.select(*(F.col(f"d.`{c}`") for c in documents.columns),
                         F.struct(F.col(f"d.{name}.size").alias("size"), "p.plan.*").alias(name))


def mixed_documents(documents: DataFrame, **options) -> DataFrame:
    """The mix itself: one row per document copy, with a struct column ``mix`` (shard, copy, place).

    A shard read in the order of ``place`` is shuffled.
    """
    name = unused_name(documents, "mix")
    copies = F.transform(F.col(f"{name}.shards"), lambda shard, copy: F.struct(
        shard.alias("shard"), copy.alias("copy"), F.xxhash64("doc_id", copy, shard).alias("place")))
    return mix(documents, **options).select(*(F.col(f"`{c}`") for c in documents.columns), F.explode(copies).alias(name))


def mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its size, its source's size and target, and the words the mix takes from it."""
    documents = table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return mix(documents).select(
        "doc_id", "mix.size", "mix.source_size", "mix.target",
        (F.col("mix.size") * F.size("mix.shards")).alias("taken"))
