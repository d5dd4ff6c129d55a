"""DuckDB SQL stating the expected result of jobs whose output SQL can express exactly.

Each constant is named for what it computes and is run over views named after the tables
(`vehicle_envelopes`, `telemetry_archive`, `location_lines`). Timestamps come out as UTC wall-clock
TIMESTAMPs and doubles are left unrounded; tests compare them with the Spark jobs.
"""

# Distinct archive rows with the vin, device time and state that state logic needs.
_REPORTS = """
reports AS (
  SELECT DISTINCT * FROM telemetry_archive
  WHERE vin IS NOT NULL AND device_ts IS NOT NULL AND state IS NOT NULL
)"""

_POSITIONED = """
positioned AS (
  SELECT DISTINCT * FROM telemetry_archive
  WHERE vin IS NOT NULL AND device_ts IS NOT NULL AND isfinite(latitude) AND isfinite(longitude)
)"""


def _haversine(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    return (f"(2 * 6371008.8 * asin(sqrt(pow(sin((radians({lat2}) - radians({lat1})) / 2), 2)"
            f" + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin((radians({lon2}) - radians({lon1})) / 2), 2))))")


HEARTBEATS = """
SELECT decode(key) AS vin, "timestamp" AT TIME ZONE 'UTC' AS ingest_ts FROM vehicle_envelopes
"""

ALIVE_VEHICLES_PER_10S = """
WITH w AS (
  SELECT (epoch_us("timestamp") // 10000000) * 10000000 AS ws, decode(key) AS vin FROM vehicle_envelopes
)
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 10000000) AS window_end,
       count(DISTINCT vin) AS alive_vehicles
FROM w GROUP BY ws
"""

ALIVE_VEHICLES_FIRST_1000_WINDOWS = f"""
SELECT * FROM ({ALIVE_VEHICLES_PER_10S}) ORDER BY window_start LIMIT 1000
"""

ALIVE_VEHICLES_FINALIZED = f"""
SELECT * FROM ({ALIVE_VEHICLES_PER_10S})
WHERE epoch_us(window_end) <= (SELECT epoch_us(max("timestamp")) FROM vehicle_envelopes) - 2000000
"""

ALIVE_VEHICLES_SLIDING_1M_10S = """
WITH hb AS (SELECT epoch_us("timestamp") // 10000000 AS b, decode(key) AS vin FROM vehicle_envelopes),
w AS (SELECT b - i AS s, vin FROM hb, range(0, 6) AS t(i))
SELECT make_timestamp(s * 10000000) AS window_start, make_timestamp(s * 10000000 + 60000000) AS window_end,
       count(DISTINCT vin) AS alive_vehicles
FROM w GROUP BY s
"""

LOST_VEHICLES_2M = """
WITH hb AS (
  SELECT decode(key) AS vin, epoch_us("timestamp") AS us FROM vehicle_envelopes WHERE key IS NOT NULL
),
cutoff AS (SELECT max(epoch_us("timestamp")) AS a FROM vehicle_envelopes),
present AS (SELECT DISTINCT us // 120000000 AS w, vin FROM hb, cutoff WHERE us < a)
SELECT make_timestamp((p.w + 1) * 120000000) AS window_start, p.vin
FROM present p, cutoff
WHERE NOT EXISTS (SELECT 1 FROM present q WHERE q.w = p.w + 1 AND q.vin = p.vin)
  AND (p.w + 2) * 120000000 <= a
"""

RECORDS_PER_WINDOW_PARTITION = """
SELECT topic, "partition", make_timestamp((epoch_us("timestamp") // 10000000) * 10000000) AS window_start,
       count(*) AS "rows", count(DISTINCT "offset") AS messages, count(*) - count(DISTINCT "offset") AS repeats,
       min("offset") AS min_offset, max("offset") AS max_offset
FROM vehicle_envelopes GROUP BY ALL
"""

LATE_ENVELOPES_2S = """
WITH m AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM vehicle_envelopes),
r AS (
  SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM m
)
SELECT topic, "partition", "offset", "timestamp" AT TIME ZONE 'UTC' AS "timestamp",
       epoch_ms(prior_max) - epoch_ms("timestamp") AS behind_ms
FROM r WHERE epoch_us("timestamp") < epoch_us(prior_max) - 2000000
"""

MOST_ACTIVE_KEYS_TOP10 = """
WITH m AS (SELECT DISTINCT topic, "partition", "offset", key FROM vehicle_envelopes WHERE key IS NOT NULL),
c AS (SELECT decode(key) AS vin, count(*) AS messages FROM m GROUP BY key)
SELECT CAST(row_number() OVER (ORDER BY messages DESC, encode(vin)) AS INTEGER) AS rank, vin, messages,
       messages / (SELECT sum(messages) FROM c) AS share
FROM c ORDER BY messages DESC, encode(vin) LIMIT 10
"""

ENVELOPE_COMPACTION = """
WITH m AS (SELECT DISTINCT * FROM vehicle_envelopes WHERE key IS NOT NULL),
l AS (SELECT *, row_number() OVER (PARTITION BY topic, "partition", key ORDER BY "offset" DESC) AS rn FROM m)
SELECT topic, "partition", key, "offset", "timestamp" AT TIME ZONE 'UTC' AS "timestamp", value
FROM l WHERE rn = 1 AND value IS NOT NULL
"""

VEHICLE_LATEST_STATE = f"""
WITH {_REPORTS}
SELECT vin, fleet, device_ts AT TIME ZONE 'UTC' AS device_ts, seq, state, latitude, longitude FROM reports
QUALIFY row_number() OVER (PARTITION BY vin ORDER BY device_ts DESC, seq DESC) = 1
"""

FLEET_STATE_COUNTS = f"""
SELECT fleet, state, count(*) AS vehicles FROM ({VEHICLE_LATEST_STATE}) GROUP BY fleet, state
"""

FLEET_POSITIONS_AT_NOON = """
WITH r AS (
  SELECT DISTINCT * FROM telemetry_archive
  WHERE vin IS NOT NULL AND device_ts IS NOT NULL AND isfinite(latitude) AND isfinite(longitude)
    AND device_ts <= TIMESTAMPTZ '2024-03-03 12:00:00+00'
)
SELECT vin, device_ts AT TIME ZONE 'UTC' AS device_ts, seq, state, latitude, longitude FROM r
QUALIFY row_number() OVER (PARTITION BY vin ORDER BY device_ts DESC, seq DESC) = 1
"""

STATE_TRANSITIONS = f"""
WITH {_REPORTS},
l AS (SELECT *, lag(state) OVER (PARTITION BY vin ORDER BY device_ts, seq) AS prev FROM reports)
SELECT vin, seq, device_ts AT TIME ZONE 'UTC' AS device_ts, prev AS from_state, state AS to_state
FROM l WHERE prev IS NOT NULL AND prev <> state
"""

_RUNS = f"""
WITH {_REPORTS},
l AS (SELECT *, lag(state) OVER (PARTITION BY vin ORDER BY device_ts, seq) AS prev FROM reports),
g AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR prev <> state THEN 1 ELSE 0 END)
              OVER (PARTITION BY vin ORDER BY device_ts, seq ROWS UNBOUNDED PRECEDING) AS run
  FROM l
),
fin AS (
  SELECT vin, run, latitude, longitude,
         lag(latitude) OVER (PARTITION BY vin, run ORDER BY device_ts, seq) AS plat,
         lag(longitude) OVER (PARTITION BY vin, run ORDER BY device_ts, seq) AS plon
  FROM g WHERE isfinite(latitude) AND isfinite(longitude)
),
steps AS (
  SELECT vin, run, CAST(sum(floor({_haversine('plat', 'plon', 'latitude', 'longitude')} + 0.5)) AS BIGINT) AS d
  FROM fin WHERE plat IS NOT NULL GROUP BY vin, run
),
runs AS (
  SELECT vin, run, min(state) AS state, first(seq ORDER BY device_ts, seq) AS start_seq,
         min(device_ts) AS start_ts, count(*) AS records
  FROM g GROUP BY vin, run
),
ends AS (
  SELECT r.*, lead(start_ts) OVER (PARTITION BY vin ORDER BY run) AS end_ts,
         lead(start_seq) OVER (PARTITION BY vin ORDER BY run) AS end_seq,
         coalesce(s.d, 0) AS distance_m
  FROM runs r LEFT JOIN steps s USING (vin, run)
)
"""

TRIPS = _RUNS + """
SELECT vin, start_seq, start_ts AT TIME ZONE 'UTC' AS start_ts, end_ts AT TIME ZONE 'UTC' AS end_ts, records,
       distance_m
FROM ends WHERE state = 'booked'
"""

IDLE_PERIODS = _RUNS + """
SELECT vin, start_seq, start_ts AT TIME ZONE 'UTC' AS start_ts, end_ts AT TIME ZONE 'UTC' AS end_ts, records
FROM ends WHERE state = 'available'
"""

VEHICLE_MOVES = f"""
WITH {_POSITIONED},
l AS (
  SELECT *, lag(latitude) OVER w AS plat, lag(longitude) OVER w AS plon, lag(device_ts) OVER w AS pts
  FROM positioned WINDOW w AS (PARTITION BY vin ORDER BY device_ts, seq)
)
SELECT vin, seq, device_ts AT TIME ZONE 'UTC' AS device_ts,
       CAST(floor({_haversine('plat', 'plon', 'latitude', 'longitude')} + 0.5) AS BIGINT) AS distance_m,
       epoch_ms(device_ts) - epoch_ms(pts) AS elapsed_ms
FROM l WHERE pts IS NOT NULL AND (plat <> latitude OR plon <> longitude)
"""

VEHICLE_DAILY_DISTANCE = f"""
WITH {_POSITIONED},
l AS (
  SELECT *, lag(latitude) OVER w AS plat, lag(longitude) OVER w AS plon
  FROM positioned WINDOW w AS (PARTITION BY vin ORDER BY device_ts, seq)
)
SELECT vin, CAST(device_ts AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS records,
       CAST(coalesce(sum(floor({_haversine('plat', 'plon', 'latitude', 'longitude')} + 0.5)), 0) AS BIGINT) AS distance_m
FROM l GROUP BY ALL
"""

_TIMED = """
timed AS (SELECT DISTINCT seq, vin, device_ts FROM telemetry_archive WHERE vin IS NOT NULL AND device_ts IS NOT NULL)"""

CONNECTION_OUTAGES_90S = f"""
WITH {_TIMED},
l AS (SELECT *, lead(device_ts) OVER (PARTITION BY vin ORDER BY device_ts, seq) AS nxt FROM timed),
cutoff AS (SELECT max(device_ts) AS a FROM timed)
SELECT vin, device_ts AT TIME ZONE 'UTC' AS last_seen, nxt AT TIME ZONE 'UTC' AS resumed_at FROM l
WHERE nxt IS NOT NULL AND epoch_us(nxt) - epoch_us(device_ts) > 90000000
UNION ALL
SELECT vin, max(device_ts) AT TIME ZONE 'UTC', NULL FROM timed GROUP BY vin
HAVING (SELECT epoch_us(a) FROM cutoff) - epoch_us(max(device_ts)) > 90000000
"""

OUTAGE_SUMMARY_DAILY = f"""
SELECT CAST(last_seen AS DATE) AS day, count(*) AS outages, count(*) FILTER (WHERE resumed_at IS NULL) AS open_outages,
       count(DISTINCT vin) AS vehicles,
       avg(CASE WHEN resumed_at IS NOT NULL THEN (epoch_us(resumed_at) - epoch_us(last_seen)) / 1e6 END) AS mean_silence_s
FROM ({CONNECTION_OUTAGES_90S}) GROUP BY 1
"""

VEHICLE_SESSIONS_90S = f"""
WITH {_TIMED},
l AS (SELECT *, lag(device_ts) OVER (PARTITION BY vin ORDER BY device_ts, seq) AS prv FROM timed),
g AS (
  SELECT *, sum(CASE WHEN prv IS NULL OR epoch_us(device_ts) - epoch_us(prv) > 90000000 THEN 1 ELSE 0 END)
              OVER (PARTITION BY vin ORDER BY device_ts, seq ROWS UNBOUNDED PRECEDING) AS s
  FROM l
)
SELECT vin, min(device_ts) AT TIME ZONE 'UTC' AS session_start, max(device_ts) AT TIME ZONE 'UTC' AS session_end,
       count(*) AS records
FROM g GROUP BY vin, s
"""

VEHICLE_UTILIZATION_DAILY = f"""
WITH {_REPORTS}
SELECT vin, CAST(device_ts AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS records,
       count(*) FILTER (WHERE state = 'booked') AS booked_records,
       count(*) FILTER (WHERE state = 'booked') / count(*) AS booked_share
FROM reports GROUP BY ALL
"""

FLEET_UTILIZATION_HOURLY = f"""
WITH {_REPORTS}
SELECT fleet, date_trunc('hour', device_ts AT TIME ZONE 'UTC') AS hour, count(DISTINCT vin) AS vehicles,
       count(DISTINCT vin) FILTER (WHERE state = 'booked') AS booked_vehicles,
       count(DISTINCT vin) FILTER (WHERE state = 'booked') / count(DISTINCT vin) AS booked_share
FROM reports GROUP BY ALL
"""

TRIP_STATS_PER_FLEET_DAY = _RUNS + """,
archive AS (SELECT DISTINCT seq, fleet FROM telemetry_archive)
SELECT a.fleet, CAST(t.start_ts AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS trips,
       count(*) FILTER (WHERE end_ts IS NULL) AS open_trips, CAST(sum(distance_m) AS BIGINT) AS distance_m,
       avg(CASE WHEN end_ts IS NOT NULL THEN (epoch_us(end_ts) - epoch_us(start_ts)) / 60e6 END) AS mean_closed_minutes
FROM ends t LEFT JOIN archive a ON a.seq = t.start_seq
WHERE t.state = 'booked' GROUP BY ALL
"""

TRIP_OD_MATRIX = _RUNS + """,
pos AS (SELECT DISTINCT seq, latitude, longitude FROM telemetry_archive WHERE isfinite(latitude) AND isfinite(longitude))
SELECT CAST(floor(o.latitude * 100) AS BIGINT) AS from_lat, CAST(floor(o.longitude * 100) AS BIGINT) AS from_lon,
       CAST(floor(d.latitude * 100) AS BIGINT) AS to_lat, CAST(floor(d.longitude * 100) AS BIGINT) AS to_lon,
       count(*) AS trips
FROM ends t JOIN pos o ON o.seq = t.start_seq JOIN pos d ON d.seq = t.end_seq
WHERE t.state = 'booked' AND t.end_ts IS NOT NULL GROUP BY ALL
"""

IDLE_TIME_PER_CELL = _RUNS + """,
pos AS (SELECT DISTINCT seq, latitude, longitude FROM telemetry_archive WHERE isfinite(latitude) AND isfinite(longitude))
SELECT CAST(floor(o.latitude * 100) AS BIGINT) AS cell_lat, CAST(floor(o.longitude * 100) AS BIGINT) AS cell_lon,
       count(*) AS periods, sum((epoch_us(end_ts) - epoch_us(start_ts)) / 1e6) AS idle_seconds
FROM ends t JOIN pos o ON o.seq = t.start_seq
WHERE t.state = 'available' AND t.end_ts IS NOT NULL GROUP BY ALL
"""

VEHICLE_TIMELINE_MINUTELY = f"""
WITH {_REPORTS},
m AS (
  SELECT vin, epoch_us(device_ts) // 60000000 AS mi, count(*) AS records,
         last(state ORDER BY device_ts, seq) AS st
  FROM reports GROUP BY ALL
),
span AS (SELECT vin, min(mi) AS lo, max(mi) AS hi FROM m GROUP BY vin),
grid AS (SELECT vin, g.mi FROM span, range(lo, hi + 1) AS g(mi))
SELECT g.vin, make_timestamp(g.mi * 60000000) AS minute,
       last_value(m.st IGNORE NULLS) OVER (PARTITION BY g.vin ORDER BY g.mi ROWS UNBOUNDED PRECEDING) AS state,
       coalesce(m.records, 0) AS records
FROM grid g LEFT JOIN m ON m.vin = g.vin AND m.mi = g.mi
"""

ARCHIVE_QUARANTINE = """
WITH r AS (SELECT DISTINCT * FROM telemetry_archive),
f AS (
  SELECT *, min(seq) OVER (PARTITION BY vin, device_ts) AS first_seq FROM r
)
SELECT seq, vin, device_ts AT TIME ZONE 'UTC' AS device_ts,
  CASE
    WHEN vin IS NULL OR vin = '' THEN 'no_vin'
    WHEN device_ts IS NULL OR ingest_ts IS NULL THEN 'no_time'
    WHEN NOT (isfinite(latitude) AND isfinite(longitude)) OR latitude IS NULL OR longitude IS NULL
         OR abs(latitude) > 90 OR abs(longitude) > 180 THEN 'bad_position'
    WHEN state IS NULL OR state NOT IN ('available', 'booked') THEN 'bad_state'
    WHEN vin IS NOT NULL AND device_ts IS NOT NULL AND first_seq < seq THEN 'conflict'
  END AS reason
FROM f WHERE reason IS NOT NULL
"""

LOCATION_SCAN = r"""
WITH f AS (
  SELECT line_no,
         regexp_replace(coalesce(string_split(line, ',')[2], ''), '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS a,
         regexp_replace(coalesce(string_split(line, ',')[4], ''), '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS b,
         len(string_split(line, ',')) AS n
  FROM location_lines
)
SELECT line_no,
       CASE WHEN n >= 2 AND regexp_full_match(a, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(a AS DOUBLE) END AS latitude,
       CASE WHEN n >= 4 AND regexp_full_match(b, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(b AS DOUBLE) END AS longitude
FROM f
"""

NEAREST_LOCATION_SNAP = f"""
WITH loc AS (
  SELECT line_no, latitude AS llat, longitude AS llon FROM ({LOCATION_SCAN})
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180
),
rep AS (SELECT DISTINCT seq, latitude, longitude FROM telemetry_archive WHERE isfinite(latitude) AND isfinite(longitude)),
d AS (SELECT seq, line_no, {_haversine('latitude', 'longitude', 'llat', 'llon')} AS distance_m FROM rep, loc)
SELECT seq, arg_min(line_no, (distance_m, line_no)) AS line_no, min(distance_m) AS distance_m FROM d GROUP BY seq
"""

LOCATION_VISITS_25M = f"""
WITH snap AS ({NEAREST_LOCATION_SNAP}),
loc AS (
  SELECT line_no FROM ({LOCATION_SCAN})
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180
),
v AS (SELECT DISTINCT seq, vin FROM telemetry_archive),
hits AS (SELECT s.line_no, v.vin FROM snap s JOIN v USING (seq) WHERE s.distance_m <= 25)
SELECT l.line_no, count(h.line_no) AS reports, count(DISTINCT h.vin) AS vehicles
FROM loc l LEFT JOIN hits h USING (line_no) GROUP BY l.line_no
"""

ZONE_OCCUPANCY_HOURLY = f"""
WITH snap AS ({NEAREST_LOCATION_SNAP}),
zones AS (
  SELECT line_no, nullif(regexp_replace(coalesce(string_split(line, ',')[3], ''), '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '') AS zone
  FROM location_lines
),
r AS (SELECT DISTINCT seq, vin, device_ts FROM telemetry_archive WHERE device_ts IS NOT NULL)
SELECT z.zone, make_timestamp((epoch_us(r.device_ts) // 3600000000) * 3600000000) AS hour, count(*) AS reports,
       count(DISTINCT r.vin) AS vehicles
FROM snap s JOIN r USING (seq) JOIN zones z USING (line_no)
WHERE s.distance_m <= 25 AND z.zone IS NOT NULL
GROUP BY ALL
"""

_LATEST = "(SELECT epoch_us(max(device_ts)) FROM telemetry_archive WHERE vin IS NOT NULL AND state IS NOT NULL)"

PEAK_CARS_IN_USE = _RUNS + f""",
archive AS (SELECT DISTINCT seq, fleet FROM telemetry_archive),
t AS (
  SELECT a.fleet, epoch_us(start_ts) AS s, coalesce(epoch_us(end_ts), {_LATEST} + 1) AS e
  FROM ends JOIN archive a ON a.seq = start_seq WHERE state = 'booked'
),
moments AS (
  SELECT DISTINCT fleet, s AS m FROM t WHERE s < e
  UNION
  SELECT fleet, unnest(range((s // 86400000000 + 1) * 86400000000, e, 86400000000)) FROM t
),
counts AS (
  SELECT m.fleet, m.m, count(*) AS n FROM moments m JOIN t ON t.fleet IS NOT DISTINCT FROM m.fleet AND t.s <= m.m AND m.m < t.e
  GROUP BY ALL
)
SELECT fleet, CAST(make_timestamp(m) AS DATE) AS day, max(n) AS peak_cars,
       make_timestamp(arg_min(m, (-n, m))) AS peak_ts
FROM counts GROUP BY ALL
"""

SUPPLY_DEMAND_HOURLY = _RUNS + f""",
pos AS (SELECT DISTINCT seq, latitude, longitude FROM telemetry_archive WHERE isfinite(latitude) AND isfinite(longitude)),
h AS (SELECT unnest(range(0, 48)) * 3600000000 + (SELECT min(epoch_us(device_ts)) FROM reports) // 86400000000 * 86400000000 AS h),
events AS (
  SELECT start_seq AS seq, epoch_us(start_ts) // 3600000000 * 3600000000 AS h, 0 AS f, 1 AS s, 0 AS e FROM ends WHERE state = 'booked'
  UNION ALL
  SELECT end_seq, epoch_us(end_ts) // 3600000000 * 3600000000, 0, 0, 1 FROM ends WHERE state = 'booked' AND end_ts IS NOT NULL
  UNION ALL
  SELECT start_seq, h, 1, 0, 0 FROM ends JOIN h ON epoch_us(start_ts) <= h AND h < coalesce(epoch_us(end_ts), {_LATEST} + 1)
  WHERE state = 'available'
)
SELECT CAST(floor(latitude * 100) AS BIGINT) AS cell_lat, CAST(floor(longitude * 100) AS BIGINT) AS cell_lon,
       make_timestamp(h) AS hour, CAST(sum(f) AS BIGINT) AS free_cars, CAST(sum(s) AS BIGINT) AS trips_started,
       CAST(sum(e) AS BIGINT) AS trips_ended
FROM events JOIN pos USING (seq) GROUP BY ALL
"""

TRIP_SPEED_OUTLIERS_200 = _RUNS + f""",
located AS (
  SELECT vin, run, seq, device_ts, latitude, longitude, lag(seq) OVER w AS from_seq, lag(device_ts) OVER w AS pts,
         lag(latitude) OVER w AS plat, lag(longitude) OVER w AS plon
  FROM g WHERE state = 'booked' AND isfinite(latitude) AND isfinite(longitude)
  WINDOW w AS (PARTITION BY vin, run ORDER BY device_ts, seq)
),
d AS (
  SELECT *, CAST(floor({_haversine('plat', 'plon', 'latitude', 'longitude')} + 0.5) AS BIGINT) AS distance_m,
         epoch_ms(device_ts) - epoch_ms(pts) AS elapsed_ms
  FROM located WHERE from_seq IS NOT NULL
)
SELECT d.vin, r.start_seq, from_seq, seq, device_ts AT TIME ZONE 'UTC' AS device_ts, distance_m, elapsed_ms,
       CASE WHEN elapsed_ms <> 0 THEN distance_m * 3600.0::DOUBLE / elapsed_ms END AS speed_kmh
FROM d JOIN runs r USING (vin, run) WHERE distance_m * 3600 > 200 * elapsed_ms
"""

CONNECTION_DEAD_ZONES_90S = """
WITH rows AS (
  SELECT DISTINCT seq, vin, device_ts, latitude, longitude, isfinite(latitude) AND isfinite(longitude) AS placed,
         CAST(floor(CASE WHEN isfinite(latitude) THEN latitude END * 100) AS BIGINT) AS cell_lat,
         CAST(floor(CASE WHEN isfinite(longitude) THEN longitude END * 100) AS BIGINT) AS cell_lon
  FROM telemetry_archive WHERE vin IS NOT NULL AND device_ts IS NOT NULL
),
l AS (
  SELECT *, epoch_us(lead(device_ts) OVER (PARTITION BY vin ORDER BY device_ts, seq)) - epoch_us(device_ts) AS gap,
         (SELECT epoch_us(max(device_ts)) FROM rows) - epoch_us(device_ts) AS open_gap
  FROM rows
)
SELECT cell_lat, cell_lon, count(*) AS reports, count(*) FILTER (WHERE coalesce(gap, open_gap) > 90000000) AS outages,
       count(DISTINCT vin) FILTER (WHERE coalesce(gap, open_gap) > 90000000) AS vehicles,
       count(*) FILTER (WHERE coalesce(gap, open_gap) > 90000000) / count(*) AS outage_share,
       coalesce(sum(gap) FILTER (WHERE gap > 90000000), 0) / 1e6 AS silent_s
FROM l WHERE placed GROUP BY ALL
"""

SHARED_OUTAGES_500M_60S = f"""
WITH RECURSIVE seen AS (
  SELECT DISTINCT seq, vin, device_ts, latitude, longitude FROM telemetry_archive WHERE vin IS NOT NULL AND device_ts IS NOT NULL
),
l AS (
  SELECT *, coalesce(lead(device_ts) OVER (PARTITION BY vin ORDER BY device_ts, seq), (SELECT max(device_ts) FROM seen)) AS nxt
  FROM seen
),
r AS (SELECT row_number() OVER () AS id, vin, epoch_us(device_ts) AS t, epoch_us(nxt) - epoch_us(device_ts) > 90000000 AS lost,
             device_ts AT TIME ZONE 'UTC' AS began, latitude AS lat, longitude AS lon
      FROM l WHERE isfinite(latitude) AND isfinite(longitude)),
near AS MATERIALIZED (
  SELECT a.id AS a, b.id AS b, b.vin, b.lost FROM (FROM r WHERE lost) a JOIN r b ON b.t BETWEEN a.t - 60000000 AND a.t + 60000000
  WHERE {_haversine('a.lat', 'a.lon', 'b.lat', 'b.lon')} <= 500
),
core AS MATERIALIZED (
  SELECT a AS id FROM near GROUP BY a
  HAVING count(DISTINCT vin) FILTER (WHERE lost) >= 3 AND 2 * count(DISTINCT vin) FILTER (WHERE lost) >= count(DISTINCT vin)
),
reach AS (
  SELECT id, id AS root FROM core
  UNION SELECT near.b, reach.root FROM reach JOIN near ON near.a = reach.id JOIN core ON core.id = near.b
),
groups AS (SELECT id, min(root) AS root FROM reach GROUP BY id),
members AS (SELECT DISTINCT root, b AS id FROM groups JOIN near ON a = groups.id WHERE near.lost),
firsts AS (SELECT root, min({{'began': began, 'vin': vin}}) AS f FROM groups JOIN r USING (id) GROUP BY root)
SELECT f.began, f.vin AS first_vin, count(*) AS outages, count(DISTINCT vin) AS vehicles, avg(lat) AS latitude, avg(lon) AS longitude
FROM members JOIN r USING (id) JOIN firsts USING (root) GROUP BY root, f
"""

TRIPS_ANONYMOUS_EXPORT_5 = _RUNS + """,
pos AS (SELECT DISTINCT seq, latitude, longitude FROM telemetry_archive WHERE isfinite(latitude) AND isfinite(longitude)),
t AS (
  SELECT date_trunc('hour', start_ts) AT TIME ZONE 'UTC' AS hour, vin, o.latitude AS a, o.longitude AS b, d.latitude AS c, d.longitude AS d
  FROM ends JOIN pos o ON o.seq = start_seq JOIN pos d ON d.seq = end_seq WHERE state = 'booked' AND end_ts IS NOT NULL
),
cells AS (
  SELECT hour, vin, [[CAST(floor(v * g) AS BIGINT) FOR v IN [a, b, c, d]] FOR g IN [100, 10, 1]] AS place FROM t
),
n AS (SELECT *, len(list_distinct(list(vin) OVER (PARTITION BY hour, place[1]))) >= 5 AS fine FROM cells),
m AS (SELECT *, NOT fine AND len(list_distinct(list(vin) OVER (PARTITION BY hour, fine, place[2]))) >= 5 AS middle FROM n),
levels AS (SELECT hour, vin, CASE WHEN fine THEN 100 WHEN middle THEN 10 ELSE 1 END AS grid,
                  CASE WHEN fine THEN place[1] WHEN middle THEN place[2] ELSE place[3] END AS place FROM m)
SELECT hour, grid AS cells_per_degree, place[1] AS from_lat, place[2] AS from_lon, place[3] AS to_lat, place[4] AS to_lon,
       count(*) AS trips, count(DISTINCT vin) AS vehicles
FROM levels GROUP BY ALL HAVING count(DISTINCT vin) >= 5
"""

#: Job name -> SQL stating its result.
BY_JOB = {
    "heartbeats": HEARTBEATS,
    "alive_vehicles": ALIVE_VEHICLES_PER_10S,
    "alive_vehicles_first_windows": ALIVE_VEHICLES_FIRST_1000_WINDOWS,
    "alive_vehicles_finalized": ALIVE_VEHICLES_FINALIZED,
    "alive_vehicles_sliding": ALIVE_VEHICLES_SLIDING_1M_10S,
    "lost_vehicles": LOST_VEHICLES_2M,
    "records_per_window_partition": RECORDS_PER_WINDOW_PARTITION,
    "late_envelopes": LATE_ENVELOPES_2S,
    "most_active_vehicles": MOST_ACTIVE_KEYS_TOP10,
    "envelope_compaction": ENVELOPE_COMPACTION,
    "vehicle_latest_state": VEHICLE_LATEST_STATE,
    "fleet_state_counts": FLEET_STATE_COUNTS,
    "fleet_positions_as_of": FLEET_POSITIONS_AT_NOON,
    "state_transitions": STATE_TRANSITIONS,
    "trips": TRIPS,
    "idle_periods": IDLE_PERIODS,
    "vehicle_moves": VEHICLE_MOVES,
    "vehicle_daily_distance": VEHICLE_DAILY_DISTANCE,
    "connection_outages": CONNECTION_OUTAGES_90S,
    "outage_summary_daily": OUTAGE_SUMMARY_DAILY,
    "vehicle_sessions": VEHICLE_SESSIONS_90S,
    "vehicle_utilization_daily": VEHICLE_UTILIZATION_DAILY,
    "fleet_utilization_hourly": FLEET_UTILIZATION_HOURLY,
    "trip_stats_per_fleet_day": TRIP_STATS_PER_FLEET_DAY,
    "trip_od_matrix": TRIP_OD_MATRIX,
    "idle_time_per_cell": IDLE_TIME_PER_CELL,
    "vehicle_timeline_minutely": VEHICLE_TIMELINE_MINUTELY,
    "archive_quarantine": ARCHIVE_QUARANTINE,
    "location_scan": LOCATION_SCAN,
    "nearest_location_snap": NEAREST_LOCATION_SNAP,
    "location_visit_counts": LOCATION_VISITS_25M,
    "zone_occupancy_hourly": ZONE_OCCUPANCY_HOURLY,
    "peak_cars_in_use": PEAK_CARS_IN_USE,
    "supply_demand_hourly": SUPPLY_DEMAND_HOURLY,
    "trip_speed_outliers": TRIP_SPEED_OUTLIERS_200,
    "connection_dead_zones": CONNECTION_DEAD_ZONES_90S,
    "shared_outages": SHARED_OUTAGES_500M_60S,
    "trips_anonymous_export": TRIPS_ANONYMOUS_EXPORT_5,
}


def all_sql() -> dict[str, str]:
    return dict(BY_JOB)
