"""Five-second room slices: the room controller's input.

Tumbling slices group a room's readings by ``event_ts`` rounded down to a
multiple of five seconds. Anchored slices follow the controller's batcher,
which opens a slice at the first reading after the previous slice closed:
``[t0, t0 + 5 s)``, then the first reading at or after ``t0 + 5 s``, and so on.

Anchoring is sequential along a room's timeline, and one room can hold a large
share of all readings, so it is computed in time chunks without gathering a
room into one task:

A. per ``(room, chunk)``: every distinct reading time points to the first time
   at least five seconds later (a sorted search); following those pointers from
   a slice start visits the slice starts. Only the times in the first five
   seconds of the chunk (and the first one after) can begin the chunk's first
   slice, so for each of them the last slice start inside the chunk is kept;
B. per room, over that small table (a few rows per chunk: candidates whose
   paths end at the same last start are merged into one run), the chunks are
   chained in time order to find where each chunk's first slice may open;
C. per ``(room, chunk)`` again: slices are cut from that start, and readings
   before it belong to the slice carried over from the previous chunk.

Partial sums from C are merged per ``(room, slice_start)``, as a slice can
straddle a chunk boundary.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermograph.functions.time import MICROS, epoch_floor
from thermograph.session import checkpoint_root
from thermograph.operators.windows import ROOM_KEYS, SUM_COLUMNS, means, merge_sums, partial_sums

SLICE_SECONDS = 5
# Chunk lengths the anchored slicer may pick, longest first, and the number of
# distinct reading times one chunk should hold at most.
ANCHOR_CHUNK_CHOICES = (86400, 21600, 3600, 1800, 600, 300, 60, 10)
ANCHOR_CHUNK_TARGET = 200_000


def tumbling_slice_sums(readings: DataFrame, seconds: int = SLICE_SECONDS) -> DataFrame:
    """Partial sums per room and tumbling slice (``pane`` = slice start, epoch seconds)."""
    return partial_sums(readings, ROOM_KEYS, epoch_floor(F.col("event_ts"), seconds))


def room_slices(readings: DataFrame, seconds: int = SLICE_SECONDS) -> DataFrame:
    """Per room and tumbling slice: reading count and mean temperature and humidity."""
    sums = tumbling_slice_sums(readings, seconds)
    return sums.select(F.timestamp_seconds("pane").alias("slice_start"), *ROOM_KEYS, "readings",
                       *reversed(means(sums)))


_CANDIDATE_SCHEMA = "area string, building string, room string, chunk long, run_end long, last_start long"
_ENTRY_SCHEMA = "area string, building string, room string, chunk long, opens boolean, threshold long, carried long"
_PARTIAL_SCHEMA = ("area string, building string, room string, slice_start long, readings long, "
                   "sum_humidity double, n_humidity long, sum_temperature double, n_temperature long")


def _next_pointers(times: np.ndarray, span: int) -> np.ndarray:
    return np.searchsorted(times, times + span, side="left")


def _with_keys(frame: pd.DataFrame, first: pd.Series) -> pd.DataFrame:
    frame.insert(0, "room", first["room"])
    frame.insert(0, "building", first["building"])
    frame.insert(0, "area", first["area"])
    return frame


def _chunk_candidates(span: int):
    """Stage A: the possible first slice starts of a chunk and the last start each leads to.

    Candidates are the times in the chunk's first ``span`` and the first time
    after it. Consecutive candidates leading to the same last start are
    interchangeable for chaining, so only runs are kept: ``run_end`` is the last
    candidate of a run. Paths from nearby starts merge quickly, so a chunk
    yields a few rows however many readings it holds.
    """
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        times = np.sort(pdf["t"].to_numpy(dtype=np.int64))
        n = len(times)
        nxt = _next_pointers(times, span)
        last = np.arange(n)
        for i in range(n - 1, -1, -1):
            if nxt[i] < n:
                last[i] = last[nxt[i]]
        chunk = int(pdf["chunk"].iloc[0])
        limit = int(np.searchsorted(times, chunk * MICROS + span, side="left"))
        cands = np.arange(min(limit + 1, n))
        ends = times[last[cands]]
        keep = np.append(ends[1:] != ends[:-1], True)
        out = pd.DataFrame({"chunk": chunk, "run_end": times[cands][keep], "last_start": ends[keep]})
        return _with_keys(out, pdf.iloc[0])
    return run


def _chain_chunks(span: int):
    """Stage B: per room, chain the chunks in time order.

    For each chunk: whether a slice opens in it, the time from which its first
    slice may open (``threshold``; null for the room's first chunk) and the start
    of the slice carried in from earlier chunks.
    """
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["chunk", "run_end"])
        rows = []
        next_open = None
        carried = None
        for chunk, group in pdf.groupby("chunk", sort=True):
            ends = group["run_end"].to_numpy(dtype=np.int64)
            lasts = group["last_start"].to_numpy(dtype=np.int64)
            pos = 0 if next_open is None else int(np.searchsorted(ends, next_open, side="left"))
            if pos < len(ends):
                rows.append((chunk, True, next_open, carried))
                carried = int(lasts[pos])
                next_open = carried + span
            else:
                rows.append((chunk, False, None, carried))
        out = pd.DataFrame(rows, columns=["chunk", "opens", "threshold", "carried"])
        out = out.astype({"threshold": "Int64", "carried": "Int64"})
        return _with_keys(out, pdf.iloc[0])
    return run


def _cut_chunk(span: int):
    """Stage C: cut a chunk's slices from its first opening; earlier times join the carried slice."""
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("t")
        times = pdf["t"].to_numpy(dtype=np.int64)
        opens, threshold, carried = pdf["opens"].iloc[0], pdf["threshold"].iloc[0], pdf["carried"].iloc[0]
        starts = np.full(len(times), -1, dtype=np.int64)
        if not pd.isna(carried):
            starts[:] = int(carried)
        if opens:
            nxt = _next_pointers(times, span)
            i = 0 if pd.isna(threshold) else int(np.searchsorted(times, int(threshold), side="left"))
            anchors = []
            while i < len(times):
                anchors.append(times[i])
                i = nxt[i]
            anchors = np.asarray(anchors, dtype=np.int64)
            after = times >= anchors[0]
            starts[after] = anchors[np.searchsorted(anchors, times[after], side="right") - 1]
        pdf = pdf.assign(slice_start=starts)
        sums = pdf.groupby("slice_start", sort=False)[SUM_COLUMNS].sum().reset_index()
        out = _with_keys(sums, pdf.iloc[0])
        return out[["area", "building", "room", "slice_start"] + SUM_COLUMNS]
    return run


def choose_chunk_seconds(per_time: DataFrame) -> int:
    """The longest chunk whose busiest (room, chunk) stays within the target size.

    Measured on the busiest room-hour (one small aggregation) and scaled to the
    chunk length, so a few large chunks serve ordinary data and a room with a
    huge share of the readings is cut finely enough for one task.
    """
    hour = F.floor(F.col("t") / F.lit(3600 * MICROS))
    busiest = (per_time.groupBy(*ROOM_KEYS, hour.alias("_h")).count()
               .agg(F.max("count")).first()[0]) or 0
    for choice in ANCHOR_CHUNK_CHOICES:
        if busiest * choice / 3600 <= ANCHOR_CHUNK_TARGET:
            return choice
    return ANCHOR_CHUNK_CHOICES[-1]


def anchored_slice_sums(readings: DataFrame, seconds: int = SLICE_SECONDS,
                        chunk_seconds: int | None = None) -> DataFrame:
    """Partial sums per room and anchored slice; ``slice_start`` in epoch microseconds.

    ``chunk_seconds`` defaults to a length chosen from the data
    (``choose_chunk_seconds``).
    """
    span = seconds * MICROS
    per_time = partial_sums(readings, ROOM_KEYS, F.unix_micros("event_ts")).withColumnRenamed("pane", "t")
    # Read by the chunk choice and by both chunk passes: written once to the
    # shared checkpoint folder instead of being decoded three times.
    checkpoint_root(per_time.sparkSession)
    per_time = per_time.checkpoint(eager=True)
    if chunk_seconds is None:
        chunk_seconds = max(choose_chunk_seconds(per_time), seconds)
    if chunk_seconds < seconds:
        raise ValueError("chunks must be at least one slice long")
    per_time = per_time.withColumn("chunk", epoch_floor(F.timestamp_micros("t"), chunk_seconds))
    candidates = (per_time.select(*ROOM_KEYS, "chunk", "t")
                  .groupBy(*ROOM_KEYS, "chunk")
                  .applyInPandas(_chunk_candidates(span), _CANDIDATE_SCHEMA))
    entries = candidates.groupBy(*ROOM_KEYS).applyInPandas(_chain_chunks(span), _ENTRY_SCHEMA)
    with_entry = per_time.join(entries, on=ROOM_KEYS + ["chunk"], how="inner")
    partial = with_entry.groupBy(*ROOM_KEYS, "chunk").applyInPandas(_cut_chunk(span), _PARTIAL_SCHEMA)
    return merge_sums(partial.withColumnRenamed("slice_start", "pane"), ROOM_KEYS + ["pane"])


def room_slices_anchored(readings: DataFrame, seconds: int = SLICE_SECONDS,
                         chunk_seconds: int | None = None) -> DataFrame:
    """Per room and anchored slice: start, end, reading count and mean temperature and humidity."""
    sums = anchored_slice_sums(readings, seconds, chunk_seconds)
    start = F.timestamp_micros("pane")
    return sums.select(start.alias("slice_start"), *ROOM_KEYS, "readings", *reversed(means(sums)),
                       (start + F.expr(f"INTERVAL {seconds} SECONDS")).alias("slice_end"))
