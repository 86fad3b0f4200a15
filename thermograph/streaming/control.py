"""The streaming room controller, for feeds that drop late readings and for buildings that correct them.

``hold_levels`` derives one setting for every closed slice of the measure feed. Slices
come closed and in time order from a windowed aggregation; each room's last levels
are its state.

``run_room_controller`` serves a building's local traffic, where every reading counts
however late. Each micro-batch is first summed by room and slice, so a busy room
reaches its state as a few rows. The room's timeline then corrects the settings
that a late reading changes. While the controller runs on, a timer publishes each
running slice at its end, so an idle room needs no new data. A run that ends with the
data at hand publishes running slices at once, and the next run corrects them.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from thermograph.functions import levels as L
from thermograph.operators import decode, hvac, messages, slices
from thermograph.operators.windows import ROOM_KEYS, SUM_COLUMNS
from thermograph.sinks.tables import publish_batch
from thermograph.sources.tables import BUILDING_LOG_SCHEMA
from thermograph.streaming.analysis import await_outputs
from thermograph.streaming.feeds import Endpoint, append_to, read_feed
from thermograph.streaming.timeline import HOUR, Timeline
from thermograph.streaming.windows import WindowSpec

SECONDS = slices.SLICE_SECONDS
SLICES = WindowSpec("room_slices", tuple(ROOM_KEYS), SECONDS, SECONDS)
SETTING = "slice_start timestamp, area string, building string, room string, heating int, cooling int, ventilation int"
SUMS = ("area string, building string, room string, pane long, readings long, sum_humidity double, n_humidity long, "
        "sum_temperature double, n_temperature long")
NO_SUMS = (0,) * len(SUM_COLUMNS)
ISSUED = "area string, building string, room string, revision long, pane long, heating int, cooling int, ventilation int"


class HeldLevels(StatefulProcessor):
    """Fills the levels that a slice leaves open with the room's last ones."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.levels = handle.getValueState("levels", "heating int, cooling int, ventilation int")

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        held = self.levels.get() if self.levels.exists() else (0, 0, 0)
        for r in sorted(rows, key=lambda r: r.slice_start):
            held = tuple(old if new is None else new for new, old in zip((r.heating, r.cooling, r.ventilation), held))
            yield Row(slice_start=r.slice_start, area=key[0], building=key[1], room=key[2],
                      heating=held[0], cooling=held[1], ventilation=held[2])
        self.levels.update(held)


def hold_levels(closed: DataFrame, limits: L.ComfortLimits = L.DEFAULT_LIMITS) -> DataFrame:
    """One setting for each closed slice (``slice_start``, room, ``temperature``, ``humidity``) of a stream."""
    t, h = F.col("temperature"), F.col("humidity")
    raw = closed.select("slice_start", *ROOM_KEYS, L.heating(t, limits).alias("heating"),
                        L.cooling(t, limits).alias("cooling"), L.ventilation(h, limits).alias("ventilation"))
    return raw.groupBy(*ROOM_KEYS).transformWithState(HeldLevels(), SETTING, "append", "none")


def sums_of(row: Row) -> tuple:
    """A row's sums in the order of ``SUM_COLUMNS``; a metric without values has none."""
    return tuple(row[c] or 0 for c in SUM_COLUMNS)


def next_levels(sums: tuple, held: tuple, limits: L.ComfortLimits) -> tuple[int, int, int]:
    """Heating, cooling and ventilation of a slice from its sums (``SUM_COLUMNS``) and the levels before it."""
    _, humidity, n_humidity, temperature, n_temperature = sums
    heating, cooling, ventilation = held
    if n_temperature:
        mean = temperature / n_temperature
        heating, cooling = L.whole_level(limits.temperature_min - mean), L.whole_level(mean - limits.temperature_max)
    if n_humidity:
        ventilation = L.whole_level(humidity / n_humidity - limits.humidity_max)
    return heating, cooling, ventilation


class RoomController(Timeline):
    """Keeps a room's slices and issues their settings, again where late readings change them."""

    start = (0, 0, 0)

    def __init__(self, limits: L.ComfortLimits, timers: bool):
        self.limits = limits
        self.timers = timers

    def init(self, handle: StatefulProcessorHandle) -> None:
        super().init(handle)
        self.handle = handle

    def merge(self, known: dict, fresh: dict) -> dict:
        return known | {pane: tuple(map(sum, zip(sums, known.get(pane, NO_SUMS)))) for pane, sums in fresh.items()}

    def follow(self, events: dict, situation: tuple) -> tuple[dict, tuple]:
        settings = {}
        for pane, sums in sorted(events.items()):
            settings[pane] = situation = next_levels(sums, situation, self.limits)
        return settings, situation

    def _issue(self, key, revision: int, pane: int, setting: tuple) -> Row:
        return Row(area=key[0], building=key[1], room=key[2], revision=revision, pane=pane,
                   heating=setting[0], cooling=setting[1], ventilation=setting[2])

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        fresh = defaultdict(dict)
        for r in rows:
            hour = fresh[r.pane * 1_000_000 // HOUR]
            hour[r.pane] = tuple(map(sum, zip(sums_of(r), hour.get(r.pane, NO_SUMS))))
        revision, changed, _ = self.update(fresh)
        now = timerValues.getCurrentProcessingTimeInMs() if self.timers else 0
        for pane, setting in changed:
            end = (pane + SECONDS) * 1000
            if self.timers and now < end <= now + 2 * SECONDS * 1000:  # still running; later ends come from wrong or replayed clocks
                self.handle.registerTimer(end)
            else:
                yield self._issue(key, revision, pane, setting)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        pane = expiredTimerInfo.getExpiryTimeInMs() // 1000 - SECONDS
        events, situation, _ = self.load(pane * 1_000_000 // HOUR)
        revision, _, _ = self.update({})
        yield self._issue(key, revision, pane, self.follow(events, situation)[0][pane])


def _sum_slices(root: str):
    """A micro-batch handler that decodes local measures, puts rejects aside and sums the rest by slice."""
    def process(batch: DataFrame, batch_id: int) -> None:
        records = decode.classify_records(messages.bridge_measures(batch)).persist()
        publish_batch(records.where(F.col("reason").isNotNull()).select(*decode.REJECT_COLUMNS), f"{root}/rejects", batch_id)
        publish_batch(slices.tumbling_slice_sums(records.where(F.col("reason").isNull())), f"{root}/sums", batch_id)
        records.unpersist()
    return process


def start_room_controller(spark: SparkSession, source: Endpoint, root: str, limits: L.ComfortLimits = L.DEFAULT_LIMITS,
                          until_done: bool = True):
    """Start summing slices, then issuing settings; yields each query as it starts."""
    writer = read_feed(spark, source, BUILDING_LOG_SCHEMA).writeStream.queryName("room_slice_sums") \
        .foreachBatch(_sum_slices(root)).option("checkpointLocation", f"{root}/sums-checkpoint")
    yield (writer.trigger(availableNow=True) if until_done else writer).start()
    sums = read_feed(spark, Endpoint("parquet", {"path": f"{root}/sums", "recursiveFileLookup": "true"}), SUMS)
    issued = sums.groupBy(*ROOM_KEYS).transformWithState(RoomController(limits, not until_done), ISSUED, "append",
                                                         "none" if until_done else "processingTime")
    yield append_to(issued, Endpoint("parquet", {"path": f"{root}/settings"}), f"{root}/settings-checkpoint",
                    "room_hvac_controller", until_done)


def run_room_controller(spark: SparkSession, source: Endpoint, root: str) -> DataFrame:
    """Bring the settings up to date with a building log; returns the latest message of every slice.

    Called again with the same ``root``, the controller goes on where it stopped.
    """
    for query in start_room_controller(spark, source, root):
        await_outputs(spark, [query])
    return issued_messages(spark, root)


def issued_messages(spark: SparkSession, root: str) -> DataFrame:
    """The latest setting issued for every slice, as controller messages."""
    latest = spark.read.schema(ISSUED).parquet(f"{root}/settings").groupBy(*ROOM_KEYS, "pane") \
        .agg(F.max_by(F.struct(*hvac.LEVELS), "revision").alias("last"))
    return hvac.messages(latest.select(F.timestamp_seconds("pane").alias("slice_start"), *ROOM_KEYS, "last.*"))
