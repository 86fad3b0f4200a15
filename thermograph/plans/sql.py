"""Independent DuckDB statements of what several jobs return.

Each constant is a complete query over the landed logs registered as views
named ``measure_log``, ``building_log`` and ``connection_log``. They restate the
rules in plain SQL, without sharing code with the Spark jobs, and the test
suite compares each job's output with its statement. Times are compared as UTC:
timestamp columns are returned as naive UTC timestamps.
"""

# Readings of the measure log: one per distinct seq, qualified key, JSON-object payload.
READINGS_CTE_SQL = """
raw AS (
  SELECT DISTINCT ON (seq) seq, key, value, ingest_ts FROM measure_log ORDER BY seq
),
parts AS (
  SELECT *, string_split(key, '/') AS p,
         CASE WHEN coalesce(json_valid(value), false) THEN json_type(value) = 'OBJECT' ELSE false END AS payload_ok
  FROM raw
),
judged AS (
  SELECT *,
    coalesce(len(p) = 9 AND p[1] = 'area' AND p[3] = 'building' AND p[5] = 'room'
             AND p[7] = 'sensor' AND p[9] = 'measure'
             AND p[2] <> '' AND p[4] <> '' AND p[6] <> '' AND p[8] <> '', false) AS key_ok
  FROM parts
),
typed AS (
  SELECT seq, p[2] AS area, p[4] AS building, p[6] AS room, p[8] AS sensor,
    CASE WHEN json_type(value, '$.temperature') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
         THEN try_cast(json_extract_string(value, '$.temperature')::DOUBLE AS FLOAT) END AS t0,
    CASE WHEN json_type(value, '$.humidity') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
         THEN try_cast(json_extract_string(value, '$.humidity')::DOUBLE AS FLOAT) END AS h0,
    CASE WHEN json_type(value, '$.timestamp') IN ('BIGINT', 'UBIGINT')
         THEN try_cast(json_extract_string(value, '$.timestamp') AS BIGINT) END AS stamp,
    timezone('UTC', ingest_ts) AS ingest_ts
  FROM judged WHERE key_ok AND payload_ok
),
readings AS (
  SELECT seq, area, building, room, sensor,
    CASE WHEN isfinite(t0) THEN t0 END AS temperature,
    CASE WHEN isfinite(h0) THEN h0 END AS humidity,
    CASE WHEN stamp IS NOT NULL THEN timezone('UTC', to_timestamp(stamp)) ELSE ingest_ts END AS event_ts,
    ingest_ts,
    stamp IS NOT NULL AS device_time
  FROM typed
)
"""

DECODED_READINGS_SQL = "WITH " + READINGS_CTE_SQL + """
SELECT seq, area, building, room, sensor, temperature, humidity, event_ts, ingest_ts FROM readings
"""

MEASURE_REJECTS_SQL = "WITH " + READINGS_CTE_SQL + """
SELECT seq, key, value, timezone('UTC', ingest_ts) AS ingest_ts,
       CASE WHEN NOT key_ok THEN 'bad_key' ELSE 'bad_payload' END AS reason
FROM judged WHERE NOT (key_ok AND payload_ok)
"""

TOPIC_LOCATIONS_SQL = """
WITH k AS (
  SELECT key, count(DISTINCT seq) AS messages FROM measure_log WHERE key IS NOT NULL GROUP BY key
), p AS (SELECT *, string_split(key, '/') AS p FROM k),
v AS (
  SELECT *, coalesce(len(p) = 9 AND p[1] = 'area' AND p[3] = 'building' AND p[5] = 'room'
             AND p[7] = 'sensor' AND p[9] = 'measure'
             AND p[2] <> '' AND p[4] <> '' AND p[6] <> '' AND p[8] <> '', false) AS valid FROM p
)
SELECT key, valid,
       CASE WHEN valid THEN p[2] END AS area, CASE WHEN valid THEN p[4] END AS building,
       CASE WHEN valid THEN p[6] END AS room, CASE WHEN valid THEN p[8] END AS sensor, messages
FROM v
"""


def sliding_window_sql(keys: list[str], size: int, slide: int) -> str:
    """Sliding-window means by cross-joining each reading with its window offsets."""
    key_list = ", ".join(keys)
    copies = size // slide
    return "WITH " + READINGS_CTE_SQL + f"""
, expanded AS (
  SELECT r.*, (floor(epoch_us(event_ts) / {slide * 1_000_000})::BIGINT - i) * {slide} AS window_start
  FROM readings r CROSS JOIN range({copies}) t(i)
)
SELECT window_start, window_start + {size} AS window_end, {key_list},
       avg(humidity::DOUBLE) AS humidity, avg(temperature::DOUBLE) AS temperature
FROM expanded GROUP BY window_start, {key_list}
"""


HOURLY_PER_ROOM_SQL = sliding_window_sql(["area", "building", "room"], 10, 2)
DAILY_PER_ROOM_SQL = sliding_window_sql(["area", "building", "room"], 60, 10)
WEEKLY_PER_ROOM_SQL = sliding_window_sql(["area", "building", "room"], 600, 60)
HOURLY_PER_BUILDING_SQL = sliding_window_sql(["area", "building"], 10, 2)
DAILY_PER_BUILDING_SQL = sliding_window_sql(["area", "building"], 60, 10)
WEEKLY_PER_BUILDING_SQL = sliding_window_sql(["area", "building"], 600, 60)
HOURLY_PER_AREA_SQL = sliding_window_sql(["area"], 10, 2)
DAILY_PER_AREA_SQL = sliding_window_sql(["area"], 60, 10)
WEEKLY_PER_AREA_SQL = sliding_window_sql(["area"], 600, 60)

# Global sliding means with no location key.
DAILY_FROM_PANES_SQL = "WITH " + READINGS_CTE_SQL + """
, expanded AS (
  SELECT r.*, (floor(epoch_us(event_ts) / 10000000)::BIGINT - i) * 10 AS window_start
  FROM readings r CROSS JOIN range(6) t(i)
)
SELECT window_start, window_start + 60 AS window_end, count(*) AS readings,
       avg(humidity::DOUBLE) AS humidity, avg(temperature::DOUBLE) AS temperature
FROM expanded GROUP BY window_start
"""

WEEKLY_FROM_PANES_SQL = "WITH " + READINGS_CTE_SQL + """
, expanded AS (
  SELECT r.*, (floor(epoch_us(event_ts) / 10000000)::BIGINT - i) * 10 AS window_start
  FROM readings r CROSS JOIN range(60) t(i)
)
SELECT window_start, window_start + 600 AS window_end, count(*) AS readings,
       avg(humidity::DOUBLE) AS humidity, avg(temperature::DOUBLE) AS temperature
FROM expanded GROUP BY window_start
"""

CALENDAR_WINDOWS_SQL = "WITH " + READINGS_CTE_SQL + """
, tagged AS (
  SELECT 'hour' AS horizon, date_trunc('hour', event_ts) AS window_start,
         date_trunc('hour', event_ts) + INTERVAL 1 HOUR AS window_end, * FROM readings
  UNION ALL
  SELECT 'day', date_trunc('day', event_ts), date_trunc('day', event_ts) + INTERVAL 1 DAY, * FROM readings
  UNION ALL
  SELECT 'week', date_trunc('week', event_ts), date_trunc('week', event_ts) + INTERVAL 7 DAY, * FROM readings
)
SELECT horizon, window_start, window_end, area, building, room, count(*) AS readings,
       avg(humidity::DOUBLE) AS humidity, avg(temperature::DOUBLE) AS temperature
FROM tagged GROUP BY horizon, window_start, window_end, area, building, room
"""

# Building messages classified by topic; the first matching rule wins.
CLASSIFIED_CTE_SQL = """
classified AS (
  SELECT *, string_split(topic, '/') AS p,
    CASE WHEN regexp_full_match(topic, 'room/[0-9]+/sensor/[0-9]+/attach') THEN 'attach'
         WHEN topic = 'sensors/on' THEN 'on'
         WHEN topic = 'sensors/off' THEN 'off'
         WHEN topic = 'weather' THEN 'weather'
         WHEN regexp_full_match(topic, 'room/[^/]+/hvac') THEN 'hvac'
         WHEN regexp_full_match(topic, 'room/[^/]+/sensor/[^/]+/measure') THEN 'measure'
         ELSE 'unhandled' END AS kind
  FROM building_log
)
"""

CLASSIFY_MESSAGES_SQL = "WITH " + CLASSIFIED_CTE_SQL + """
SELECT seq, area, building, kind,
       CASE WHEN kind IN ('attach', 'hvac', 'measure') THEN p[2] END AS room,
       CASE WHEN kind IN ('attach', 'measure') THEN p[4] END AS sensor
FROM classified
"""

PARSE_COMMANDS_SQL = "WITH " + CLASSIFIED_CTE_SQL + """
SELECT seq, area, building, kind AS command,
       CASE WHEN kind = 'attach' THEN p[2] END AS room,
       CASE WHEN kind = 'attach' THEN p[4] END AS sensor,
       timezone('UTC', ingest_ts) AS cmd_ts
FROM classified WHERE kind IN ('attach', 'on', 'off')
"""

# Weather payloads: both fields must be JSON numbers.
WEATHER_BODY_SQL = """
w AS (
  SELECT seq, area, building, timezone('UTC', ingest_ts) AS ingest_ts, payload,
    CASE WHEN coalesce(json_valid(payload), false) THEN json_type(payload) = 'OBJECT' ELSE false END AS obj
  FROM classified WHERE kind = 'weather'
),
wt AS (
  SELECT *,
    coalesce(CASE WHEN obj THEN json_type(payload, '$.humidity') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
             AND json_type(payload, '$.tempc') IN ('DOUBLE', 'BIGINT', 'UBIGINT') END, false) AS fields_ok
  FROM w
),
checked AS (
  SELECT seq, area, building, ingest_ts, obj AND fields_ok AS accepted,
    CASE WHEN NOT obj THEN 'bad_json' WHEN NOT fields_ok THEN 'bad_field' END AS reason,
    CASE WHEN obj AND fields_ok THEN json_extract_string(payload, '$.humidity')::DOUBLE END AS humidity,
    CASE WHEN obj AND fields_ok THEN json_extract_string(payload, '$.tempc')::DOUBLE END AS tempc
  FROM wt
)
"""

WEATHER_CTE_SQL = CLASSIFIED_CTE_SQL + "," + WEATHER_BODY_SQL

VALIDATE_WEATHER_SQL = "WITH " + WEATHER_CTE_SQL + "SELECT * FROM checked"

CURRENT_WEATHER_SQL = "WITH " + WEATHER_CTE_SQL + """
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY area, building ORDER BY ingest_ts DESC, seq DESC) AS rn
  FROM checked WHERE accepted
)
SELECT area, building, humidity, tempc, ingest_ts AS as_of, seq FROM ranked WHERE rn = 1
"""

# HVAC payloads: all three levels must be JSON integers within 32 bits.
HVAC_BODY_SQL = """
h AS (
  SELECT seq, area, building, p[2] AS room, timezone('UTC', ingest_ts) AS ingest_ts, payload,
    CASE WHEN coalesce(json_valid(payload), false) THEN json_type(payload) = 'OBJECT' ELSE false END AS obj
  FROM classified WHERE kind = 'hvac'
),
ht AS (
  SELECT *,
    CASE WHEN obj THEN CASE WHEN json_type(payload, '$.heating') IN ('BIGINT', 'UBIGINT')
         THEN try_cast(json_extract_string(payload, '$.heating') AS INTEGER) END END AS h0,
    CASE WHEN obj THEN CASE WHEN json_type(payload, '$.ventilation') IN ('BIGINT', 'UBIGINT')
         THEN try_cast(json_extract_string(payload, '$.ventilation') AS INTEGER) END END AS v0,
    CASE WHEN obj THEN CASE WHEN json_type(payload, '$.cooling') IN ('BIGINT', 'UBIGINT')
         THEN try_cast(json_extract_string(payload, '$.cooling') AS INTEGER) END END AS c0
  FROM h
),
checked AS (
  SELECT seq, area, building, room, ingest_ts,
    obj AND h0 IS NOT NULL AND v0 IS NOT NULL AND c0 IS NOT NULL AS accepted,
    CASE WHEN NOT obj THEN 'bad_json'
         WHEN h0 IS NULL OR v0 IS NULL OR c0 IS NULL THEN 'bad_field' END AS reason,
    CASE WHEN obj AND h0 IS NOT NULL AND v0 IS NOT NULL AND c0 IS NOT NULL THEN h0 END AS heating,
    CASE WHEN obj AND h0 IS NOT NULL AND v0 IS NOT NULL AND c0 IS NOT NULL THEN v0 END AS ventilation,
    CASE WHEN obj AND h0 IS NOT NULL AND v0 IS NOT NULL AND c0 IS NOT NULL THEN c0 END AS cooling
  FROM ht
)
"""

HVAC_CTE_SQL = CLASSIFIED_CTE_SQL + "," + HVAC_BODY_SQL

VALIDATE_HVAC_SQL = "WITH " + HVAC_CTE_SQL + "SELECT * FROM checked"

LATEST_ROOM_SETTING_SQL = "WITH " + HVAC_CTE_SQL + """
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY area, building, room ORDER BY ingest_ts DESC, seq DESC) AS rn
  FROM checked WHERE accepted
)
SELECT area, building, room, heating, ventilation, cooling, ingest_ts AS as_of, seq
FROM ranked WHERE rn = 1
"""

HVAC_SETTING_CHANGES_SQL = "WITH " + HVAC_CTE_SQL + """
, ordered AS (
  SELECT *,
    coalesce(lag(heating) OVER w, 0) AS prev_heating,
    coalesce(lag(ventilation) OVER w, 0) AS prev_ventilation,
    coalesce(lag(cooling) OVER w, 0) AS prev_cooling
  FROM checked WHERE accepted
  WINDOW w AS (PARTITION BY area, building, room ORDER BY ingest_ts, seq)
)
SELECT seq, area, building, room, ingest_ts AS changed_at, heating, ventilation, cooling,
       prev_heating, prev_ventilation, prev_cooling
FROM ordered
WHERE heating <> prev_heating OR ventilation <> prev_ventilation OR cooling <> prev_cooling
"""

MESSAGE_VOLUME_SQL = "WITH " + CLASSIFIED_CTE_SQL + """
SELECT area, building, date_trunc('hour', timezone('UTC', ingest_ts)) AS hour_start, kind,
       count(*) AS messages, coalesce(sum(octet_length(encode(payload))), 0) AS payload_bytes
FROM classified GROUP BY ALL
"""

BRIDGE_BUILDING_MEASURES_SQL = """
SELECT seq, 'area/' || area || '/building/' || building || '/' || topic AS key,
       payload AS value, timezone('UTC', ingest_ts) AS ingest_ts
FROM building_log WHERE regexp_full_match(topic, 'room/[^/]+/sensor/[^/]+/measure')
"""

# Tumbling 5-second room slices.
ROOM_SLICES_CTE_SQL = READINGS_CTE_SQL + """,
room_slices AS (
  SELECT make_timestamp(floor(epoch_us(event_ts) / 5000000)::BIGINT * 5000000) AS slice_start,
         area, building, room, count(*) AS readings,
         avg(temperature::DOUBLE) AS temperature, avg(humidity::DOUBLE) AS humidity
  FROM readings GROUP BY ALL
)
"""

ROOM_SLICES_SQL = "WITH " + ROOM_SLICES_CTE_SQL + "SELECT * FROM room_slices"

HVAC_SETTINGS_CTE_SQL = ROOM_SLICES_CTE_SQL + """,
raw_levels AS (
  SELECT *,
    CASE WHEN temperature IS NOT NULL THEN least(floor(greatest(19 - temperature, 0)), 2147483647)::INTEGER END AS h,
    CASE WHEN temperature IS NOT NULL THEN least(floor(greatest(temperature - 25, 0)), 2147483647)::INTEGER END AS c,
    CASE WHEN humidity IS NOT NULL THEN least(floor(greatest(humidity - 50, 0)), 2147483647)::INTEGER END AS v
  FROM room_slices
),
hvac_settings AS (
  SELECT slice_start, area, building, room,
    coalesce(last_value(h IGNORE NULLS) OVER w, 0) AS heating,
    coalesce(last_value(c IGNORE NULLS) OVER w, 0) AS cooling,
    coalesce(last_value(v IGNORE NULLS) OVER w, 0) AS ventilation
  FROM raw_levels
  WINDOW w AS (PARTITION BY area, building, room ORDER BY slice_start
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
"""

HVAC_SETTINGS_SQL = "WITH " + HVAC_SETTINGS_CTE_SQL + "SELECT * FROM hvac_settings"

HVAC_MESSAGES_SQL = "WITH " + HVAC_SETTINGS_CTE_SQL + """
SELECT area, building, 'room/' || room || '/hvac' AS topic,
       '{"heating":' || heating || ',"ventilation":' || ventilation || ',"cooling":' || cooling || '}' AS payload,
       slice_start + INTERVAL 5 SECOND AS publish_ts
FROM hvac_settings
"""

COMFORT_COMPLIANCE_SQL = "WITH " + ROOM_SLICES_CTE_SQL + """
SELECT area, building, room, slice_start::DATE AS day, count(*) AS slices,
       count(*) FILTER (WHERE temperature BETWEEN 19 AND 25 AND humidity <= 50) AS in_range,
       (count(*) FILTER (WHERE temperature BETWEEN 19 AND 25 AND humidity <= 50)) / count(*) AS share
FROM room_slices WHERE temperature IS NOT NULL AND humidity IS NOT NULL
GROUP BY ALL
"""

HVAC_LEVEL_SECONDS_SQL = "WITH " + HVAC_SETTINGS_CTE_SQL + """
SELECT area, building, room, slice_start::DATE AS day, count(*) AS slices,
       (sum(heating) * 5)::BIGINT AS heating_seconds, (sum(cooling) * 5)::BIGINT AS cooling_seconds,
       (sum(ventilation) * 5)::BIGINT AS ventilation_seconds
FROM hvac_settings GROUP BY ALL
"""

# Latest valid weather per building at each reading (ties at one instant go to the greatest seq).
WEATHER_ASOF_SQL = "WITH " + READINGS_CTE_SQL + ", " + WEATHER_CTE_SQL + """,
wx AS (
  SELECT area, building, ingest_ts, arg_max(seq, seq) AS seq, arg_max(humidity, seq) AS humidity,
         arg_max(tempc, seq) AS tempc
  FROM checked WHERE accepted GROUP BY area, building, ingest_ts
)
SELECT r.seq, r.area, r.building, r.room, r.sensor, r.event_ts,
       coalesce(wx.humidity, 50) AS out_humidity, coalesce(wx.tempc, 22) AS out_tempc,
       wx.seq AS weather_seq
FROM readings r ASOF LEFT JOIN wx
  ON r.area = wx.area AND r.building = wx.building AND r.event_ts >= wx.ingest_ts
"""

HVAC_ASOF_SQL = "WITH " + READINGS_CTE_SQL + ", " + HVAC_CTE_SQL + """,
hx AS (
  SELECT area, building, room, ingest_ts, arg_max(seq, seq) AS seq, arg_max(heating, seq) AS heating,
         arg_max(ventilation, seq) AS ventilation, arg_max(cooling, seq) AS cooling
  FROM checked WHERE accepted GROUP BY area, building, room, ingest_ts
)
SELECT r.seq, r.area, r.building, r.room, r.sensor, r.event_ts,
       coalesce(hx.heating, 0) AS heating, coalesce(hx.ventilation, 0) AS ventilation,
       coalesce(hx.cooling, 0) AS cooling, hx.seq AS setting_seq
FROM readings r ASOF LEFT JOIN hx
  ON r.area = hx.area AND r.building = hx.building AND r.room = hx.room AND r.event_ts >= hx.ingest_ts
"""

BUILDING_DAILY_SUMMARY_SQL = "WITH " + READINGS_CTE_SQL + """
SELECT area, building, event_ts::DATE AS day, count(*) AS readings,
       count(DISTINCT sensor) AS sensors, count(DISTINCT room) AS rooms,
       min(temperature::DOUBLE) AS min_temperature, max(temperature::DOUBLE) AS max_temperature,
       avg(temperature::DOUBLE) AS mean_temperature,
       min(humidity::DOUBLE) AS min_humidity, max(humidity::DOUBLE) AS max_humidity,
       avg(humidity::DOUBLE) AS mean_humidity
FROM readings GROUP BY ALL
"""

EVENT_TIME_OUTLIERS_SQL = "WITH " + READINGS_CTE_SQL + """
SELECT seq, area, building, room, sensor, event_ts, ingest_ts,
       (epoch_us(event_ts) - epoch_us(ingest_ts)) / 1e6 AS skew_seconds
FROM readings WHERE device_time AND abs(epoch_us(event_ts) - epoch_us(ingest_ts)) > 3600e6
"""

LATE_ROWS_SQL = "WITH " + READINGS_CTE_SQL + """,
kept AS (SELECT * FROM readings WHERE epoch_us(event_ts) - epoch_us(ingest_ts) <= 3600e6),
arrivals AS (SELECT ingest_ts, max(event_ts) AS latest FROM kept GROUP BY ingest_ts),
marks AS (
  SELECT ingest_ts, max(latest) OVER (ORDER BY ingest_ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
         - INTERVAL 1 HOUR AS watermark
  FROM arrivals
)
SELECT k.seq, k.area, k.building, k.room, k.sensor, k.event_ts, k.ingest_ts, m.watermark,
       (epoch_us(m.watermark) - epoch_us(k.event_ts)) / 1e6 AS behind_seconds
FROM kept k JOIN marks m USING (ingest_ts) WHERE k.event_ts < m.watermark
"""

REDELIVERY_CANDIDATES_SQL = """
WITH m AS (
  SELECT DISTINCT ON (seq) seq, key, value, timezone('UTC', ingest_ts) AS ingest_ts
  FROM measure_log WHERE key IS NOT NULL ORDER BY seq
), o AS (
  SELECT seq, lag(seq) OVER w AS original_seq, lag(ingest_ts) OVER w AS prev_ts, ingest_ts
  FROM m WINDOW w AS (PARTITION BY key, value ORDER BY ingest_ts, seq)
)
SELECT seq, original_seq, (epoch_us(ingest_ts) - epoch_us(prev_ts)) / 1e6 AS delay_seconds
FROM o WHERE original_seq IS NOT NULL AND epoch_us(ingest_ts) - epoch_us(prev_ts) <= 10e6
"""

STUCK_SENSORS_SQL = "WITH " + READINGS_CTE_SQL + """,
o AS (
  SELECT *, lag(temperature) OVER w AS pt, lag(humidity) OVER w AS ph
  FROM readings WINDOW w AS (PARTITION BY area, building, sensor ORDER BY event_ts, seq)
),
f AS (
  SELECT *, CASE WHEN temperature IS NOT NULL AND humidity IS NOT NULL
                  AND pt IS NOT DISTINCT FROM temperature AND ph IS NOT DISTINCT FROM humidity
                 THEN 0 ELSE 1 END AS starts
  FROM o
),
g AS (
  SELECT *, sum(starts) OVER (PARTITION BY area, building, sensor ORDER BY event_ts, seq) AS run
  FROM f
)
SELECT area, building, sensor, min(event_ts) AS run_start, max(event_ts) AS run_end,
       count(*) AS readings, any_value(temperature) AS temperature, any_value(humidity) AS humidity
FROM g WHERE temperature IS NOT NULL AND humidity IS NOT NULL
GROUP BY area, building, sensor, run HAVING count(*) >= 12
"""

SENSOR_DISCONNECTS_SQL = """
WITH e AS (
  SELECT *, timezone('UTC', event_ts) AS ts,
         lag(event) OVER (PARTITION BY area, building, client_id ORDER BY event_ts, seq) AS prev
  FROM connection_log
), c AS (
  SELECT d.area, d.building, d.client_id, d.sensor, d.reason, d.ts AS disconnected_at,
         (SELECT min(x.ts) FROM e x WHERE x.area = d.area AND x.building = d.building
            AND x.client_id = d.client_id AND x.event = 'connect'
            AND (x.event_ts > d.event_ts OR (x.event_ts = d.event_ts AND x.seq > d.seq))) AS reconnected_at
  FROM e d WHERE d.event = 'disconnect' AND coalesce(d.prev, '') <> 'disconnect'
)
SELECT *, (epoch_us(reconnected_at) - epoch_us(disconnected_at)) / 1e6 AS offline_seconds FROM c
"""


def arrival_windows_sql(keys: list[str], size: int, slide: int, delay_seconds: int = 3600,
                        max_ahead_seconds: int = 3600) -> str:
    """Reading-window pairs with the watermark in force at each reading's arrival."""
    key_list = ", ".join(keys)
    return "WITH " + READINGS_CTE_SQL + f""",
kept AS (SELECT * FROM readings WHERE epoch_us(event_ts) - epoch_us(ingest_ts) <= {max_ahead_seconds}e6),
arrivals AS (SELECT ingest_ts, max(event_ts) AS latest FROM kept GROUP BY ingest_ts),
marks AS (
  SELECT ingest_ts, max(latest) OVER (ORDER BY ingest_ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
         - INTERVAL {delay_seconds} SECOND AS watermark
  FROM arrivals
),
pairs AS (
  SELECT k.seq, {', '.join('k.' + c for c in keys)}, k.humidity, k.temperature, m.watermark,
         (floor(epoch_us(k.event_ts) / {slide * 1_000_000})::BIGINT - i) * {slide} AS window_start
  FROM kept k JOIN marks m USING (ingest_ts) CROSS JOIN range({size // slide}) t(i)
),
window_pairs AS (
  SELECT *, watermark IS NULL OR make_timestamp((window_start + {size}) * 1000000) > watermark AS counted
  FROM pairs
)
"""


def stream_window_sql(keys: list[str], size: int, slide: int, delay_seconds: int = 3600) -> str:
    key_list = ", ".join(keys)
    return arrival_windows_sql(keys, size, slide, delay_seconds) + f"""
SELECT window_start, window_start + {size} AS window_end, {key_list},
       avg(humidity::DOUBLE) AS humidity, avg(temperature::DOUBLE) AS temperature
FROM window_pairs WHERE counted GROUP BY window_start, {key_list}
"""


STREAM_WINDOW_MEANS_SQL = stream_window_sql(["area", "building", "room"], 10, 2)

STREAM_LATE_DATA_SQL = arrival_windows_sql(["area", "building", "room"], 10, 2) + """
SELECT seq, area, building, room, window_start FROM window_pairs WHERE NOT counted
"""

WINDOW_ANALYSIS_SQL = " UNION ALL ".join(
    f"SELECT '{level}' AS level, '{horizon}' AS horizon, window_start, window_end, area, building, "
    f"{'room' if level == 'room' else 'NULL::VARCHAR AS room'}, humidity, temperature FROM ("
    + stream_window_sql(keys, size, slide) + ")"
    for level, keys in (("room", ["area", "building", "room"]), ("building", ["area", "building"]))
    for horizon, size, slide in (("hourly", 10, 2), ("daily", 60, 10), ("weekly", 600, 60)))

STREAM_ROOM_SLICES_CTE_SQL = arrival_windows_sql(["area", "building", "room"], 5, 5, 10) + """,
stream_slices AS (
  SELECT make_timestamp(window_start * 1000000) AS slice_start, area, building, room, count(*) AS readings,
         avg(temperature::DOUBLE) AS temperature, avg(humidity::DOUBLE) AS humidity
  FROM window_pairs WHERE counted GROUP BY ALL
)
"""

STREAM_ROOM_SLICES_SQL = STREAM_ROOM_SLICES_CTE_SQL + "SELECT * FROM stream_slices"

STREAM_HVAC_SQL = STREAM_ROOM_SLICES_CTE_SQL + """,
raw_levels AS (
  SELECT *,
    CASE WHEN temperature IS NOT NULL THEN least(floor(greatest(19 - temperature, 0)), 2147483647)::INTEGER END AS h,
    CASE WHEN temperature IS NOT NULL THEN least(floor(greatest(temperature - 25, 0)), 2147483647)::INTEGER END AS c,
    CASE WHEN humidity IS NOT NULL THEN least(floor(greatest(humidity - 50, 0)), 2147483647)::INTEGER END AS v
  FROM stream_slices
)
SELECT slice_start, area, building, room,
  coalesce(last_value(h IGNORE NULLS) OVER w, 0) AS heating,
  coalesce(last_value(c IGNORE NULLS) OVER w, 0) AS cooling,
  coalesce(last_value(v IGNORE NULLS) OVER w, 0) AS ventilation
FROM raw_levels
WINDOW w AS (PARTITION BY area, building, room ORDER BY slice_start
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

DECODE_ZERO_DEFAULT_SQL = "WITH " + READINGS_CTE_SQL + """
SELECT seq, area, building, room, sensor, coalesce(temperature, 0)::FLOAT AS temperature,
       coalesce(humidity, 0)::FLOAT AS humidity, event_ts, ingest_ts FROM readings
"""

SENSOR_COMMANDS_FANOUT_SQL = "WITH " + CLASSIFIED_CTE_SQL + """,
cmds AS (
  SELECT seq, area, building, kind AS command, CASE WHEN kind = 'attach' THEN p[2] END AS room,
         CASE WHEN kind = 'attach' THEN p[4] END AS sensor, timezone('UTC', ingest_ts) AS cmd_ts
  FROM classified WHERE kind IN ('attach', 'on', 'off')
),
known AS (SELECT DISTINCT area, building, sensor FROM cmds WHERE command = 'attach')
SELECT seq, area, building, sensor, command, room, cmd_ts FROM cmds WHERE command = 'attach'
UNION ALL
SELECT c.seq, c.area, c.building, k.sensor, c.command, NULL, c.cmd_ts
FROM cmds c JOIN known k USING (area, building) WHERE c.command IN ('on', 'off')
"""

# Readings with the weather and setting in force and the sensor's previous values.
EXPECTED_CTE_SQL = READINGS_CTE_SQL + ", " + CLASSIFIED_CTE_SQL + "," + WEATHER_BODY_SQL.replace(
    "checked AS", "wchecked AS") + """,
wx AS (
  SELECT area, building, ingest_ts, arg_max(seq, seq) AS seq, arg_max(humidity, seq) AS humidity,
         arg_max(tempc, seq) AS tempc
  FROM wchecked WHERE accepted GROUP BY area, building, ingest_ts
),
""" + HVAC_BODY_SQL.replace("checked AS", "hchecked AS") + """,
hx AS (
  SELECT area, building, room, ingest_ts, arg_max(seq, seq) AS seq, arg_max(heating, seq) AS heating,
         arg_max(ventilation, seq) AS ventilation, arg_max(cooling, seq) AS cooling
  FROM hchecked WHERE accepted GROUP BY area, building, room, ingest_ts
),
ctx AS (
  SELECT r.*, coalesce(wx.humidity, 50) AS out_humidity, coalesce(wx.tempc, 22) AS out_tempc,
         wx.seq AS weather_seq
  FROM readings r ASOF LEFT JOIN wx
    ON r.area = wx.area AND r.building = wx.building AND r.event_ts >= wx.ingest_ts
),
ctx2 AS (
  SELECT c.*, coalesce(hx.heating, 0) AS heating, coalesce(hx.ventilation, 0) AS ventilation,
         coalesce(hx.cooling, 0) AS cooling
  FROM ctx c ASOF LEFT JOIN hx
    ON c.area = hx.area AND c.building = hx.building AND c.room = hx.room AND c.event_ts >= hx.ingest_ts
),
prev AS (
  SELECT *,
    last_value(humidity::DOUBLE IGNORE NULLS) OVER w AS prev_h,
    last_value(temperature::DOUBLE IGNORE NULLS) OVER w AS prev_t
  FROM ctx2
  WINDOW w AS (PARTITION BY area, building, sensor ORDER BY event_ts, seq
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
expected AS (
  SELECT seq, area, building, room, sensor, event_ts, humidity::DOUBLE AS humidity,
         temperature::DOUBLE AS temperature,
         (coalesce(prev_h, 50) + out_humidity) / 2 - ventilation AS expected_humidity,
         (coalesce(prev_t, 22) + out_tempc) / 2 - cooling + heating AS expected_temperature,
         out_tempc, weather_seq
  FROM prev
)
"""

EXPECTED_READINGS_SQL = "WITH " + EXPECTED_CTE_SQL + """
SELECT seq, area, building, room, sensor, event_ts, humidity, temperature, expected_humidity,
       expected_temperature, humidity - expected_humidity AS humidity_residual,
       temperature - expected_temperature AS temperature_residual
FROM expected
"""

RESIDUAL_SUMMARY_SQL = "WITH " + EXPECTED_CTE_SQL + """
SELECT area, building, sensor, count(*) AS readings,
       count(temperature - expected_temperature) AS temperature_n,
       avg(abs(temperature - expected_temperature)) AS temperature_mean_abs,
       max(abs(temperature - expected_temperature)) AS temperature_max_abs,
       count(humidity - expected_humidity) AS humidity_n,
       avg(abs(humidity - expected_humidity)) AS humidity_mean_abs,
       max(abs(humidity - expected_humidity)) AS humidity_max_abs
FROM expected GROUP BY area, building, sensor
"""

INDOOR_OUTDOOR_DELTA_SQL = "WITH " + EXPECTED_CTE_SQL + """
SELECT area, building, date_trunc('hour', event_ts) AS hour_start, count(*) AS readings,
       avg(temperature) AS indoor_temperature, avg(out_tempc) AS outdoor_tempc,
       avg(temperature) - avg(out_tempc) AS delta
FROM expected WHERE weather_seq IS NOT NULL AND temperature IS NOT NULL
GROUP BY ALL
"""

HVAC_RESPONSE_SQL = "WITH " + ROOM_SLICES_CTE_SQL + ", " + HVAC_CTE_SQL + """,
hx AS (
  SELECT area, building, room, ingest_ts, arg_max(heating, seq) AS heating,
         arg_max(ventilation, seq) AS ventilation, arg_max(cooling, seq) AS cooling
  FROM checked WHERE accepted GROUP BY area, building, room, ingest_ts
),
pairs AS (
  SELECT a.area, a.building, a.room, a.slice_start + INTERVAL 5 SECOND AS pair_end,
         b.temperature - a.temperature AS delta
  FROM room_slices a JOIN room_slices b
    ON a.area = b.area AND a.building = b.building AND a.room = b.room
   AND b.slice_start = a.slice_start + INTERVAL 5 SECOND
  WHERE a.temperature IS NOT NULL AND b.temperature IS NOT NULL
),
paired AS (
  SELECT p.*, coalesce(hx.heating, 0) AS heating, coalesce(hx.cooling, 0) AS cooling,
         coalesce(hx.ventilation, 0) AS ventilation
  FROM pairs p ASOF LEFT JOIN hx
    ON p.area = hx.area AND p.building = hx.building AND p.room = hx.room AND p.pair_end >= hx.ingest_ts
)
SELECT area, building, room, heating, cooling, ventilation, count(*) AS pairs, avg(delta) AS mean_delta
FROM paired GROUP BY ALL
"""

HEAVY_HITTER_ROOMS_SQL = "WITH " + READINGS_CTE_SQL + """,
per_room AS (
  SELECT event_ts::DATE AS day, area, building, room, count(*) AS readings_estimate FROM readings GROUP BY ALL
),
shares AS (
  SELECT *, readings_estimate / sum(readings_estimate) OVER (PARTITION BY day) AS share FROM per_room
)
SELECT day, area, building, room, readings_estimate, share FROM shares WHERE share >= 0.01
"""

AUDIT_BRIDGE_SQL = "WITH " + READINGS_CTE_SQL + ", " + CLASSIFIED_CTE_SQL + """,
sent AS (
  SELECT seq, area, building, p[2] AS room, p[4] AS sensor, payload, timezone('UTC', ingest_ts) AS sent_at,
    CASE WHEN coalesce(json_valid(payload), false) THEN json_type(payload) = 'OBJECT' ELSE false END AS readable
  FROM classified WHERE kind = 'measure'
),
valued AS (
  SELECT *,
    CASE WHEN readable AND json_type(payload, '$.temperature') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
         THEN try_cast(json_extract_string(payload, '$.temperature')::DOUBLE AS FLOAT) END AS t,
    CASE WHEN readable AND json_type(payload, '$.humidity') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
         THEN try_cast(json_extract_string(payload, '$.humidity')::DOUBLE AS FLOAT) END AS h
  FROM sent
),
matched AS (
  SELECT v.seq, any_value(v.area) AS area, any_value(v.building) AS building, any_value(v.sent_at) AS sent_at,
         any_value(v.readable) AS readable, min(r.ingest_ts) AS landed_at
  FROM valued v LEFT JOIN readings r
    ON v.readable AND r.area = v.area AND r.building = v.building AND r.room = v.room AND r.sensor = v.sensor
   AND r.temperature IS NOT DISTINCT FROM v.t AND r.humidity IS NOT DISTINCT FROM v.h
   AND r.ingest_ts BETWEEN v.sent_at - INTERVAL 1 SECOND AND v.sent_at + INTERVAL 1 DAY
  GROUP BY v.seq
)
SELECT area, building, sent_at::DATE AS day, count(*) AS sent, count(*) FILTER (WHERE NOT readable) AS unreadable,
       count(landed_at) AS landed, count(*) FILTER (WHERE readable AND landed_at IS NULL) AS lost,
       avg((epoch_us(landed_at) - epoch_us(sent_at)) / 1e6) AS mean_delay_seconds
FROM matched GROUP BY ALL
"""

AUDIT_ROOM_CONTROLLERS_SQL = "WITH " + HVAC_SETTINGS_CTE_SQL + ", " + HVAC_CTE_SQL + """,
answered AS (
  SELECT s.area, s.building, s.room, s.slice_start, any_value((s.heating, s.cooling, s.ventilation)) AS due,
         arg_min((c.heating, c.cooling, c.ventilation), (c.ingest_ts, c.seq)) AS answer, count(c.seq) AS answers
  FROM hvac_settings s LEFT JOIN (SELECT * FROM checked WHERE accepted) c
    ON c.area = s.area AND c.building = s.building AND c.room = s.room
   AND c.ingest_ts >= s.slice_start + INTERVAL 5 SECOND AND c.ingest_ts < s.slice_start + INTERVAL 10 SECOND
  GROUP BY ALL
)
SELECT area, building, room, slice_start::DATE AS day, count(*) AS slices,
       count(*) FILTER (WHERE answers > 0 AND answer = due) AS agreeing,
       count(*) FILTER (WHERE answers > 0 AND answer <> due) AS differing,
       count(*) FILTER (WHERE answers = 0) AS missing
FROM answered GROUP BY ALL
"""

ROOM_COMFORT_MINUTES_SQL = "WITH " + ROOM_SLICES_CTE_SQL + """
SELECT area, building, room, slice_start::DATE AS day,
       CASE WHEN count(temperature) > 0 THEN count(*) FILTER (WHERE temperature < 19 OR temperature > 25) / 12 END
         AS temperature_minutes,
       CASE WHEN count(humidity) > 0 THEN count(*) FILTER (WHERE humidity > 50) / 12 END AS humidity_minutes
FROM room_slices GROUP BY ALL
"""

ROOM_DAYS_SQL = f"""
WITH read AS (
  SELECT area, building, room, event_ts::DATE AS day, count(*) AS readings, count(DISTINCT sensor) AS sensors,
         avg(temperature::DOUBLE) AS temperature, avg(humidity::DOUBLE) AS humidity
  FROM ({DECODED_READINGS_SQL}) GROUP BY ALL
)
SELECT area, building, room, day, readings, sensors, temperature, humidity, temperature_minutes, humidity_minutes,
       heating_seconds, cooling_seconds, ventilation_seconds
FROM read JOIN ({ROOM_COMFORT_MINUTES_SQL}) USING (area, building, room, day)
          JOIN ({HVAC_LEVEL_SECONDS_SQL}) USING (area, building, room, day)
"""
