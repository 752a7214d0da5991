"""DuckDB statements of what some jobs return, written independently of the Spark plans.

Each statement reads the input tables as views named after them and is
compared with the Spark job of the same name in the tests. The statements
spell out the rules directly (a lag and a running sum in place of the
cell-based path segmentation), so they check the Spark plans rather than
repeat them.
"""

# Valid lake pings, one per path key and second (earliest poll, then smallest position).
def _deduped(extra: str = "TRUE") -> str:
    return f"""
    SELECT * EXCLUDE (rn) FROM (
      SELECT agency_id, id AS vehicle_id, route_id, run_id, event_ts, longitude, latitude, file_epoch,
             seconds_since_report,
             row_number() OVER (PARTITION BY agency_id, id, route_id, run_id, event_ts
                                ORDER BY file_epoch, longitude, latitude, seconds_since_report) AS rn
      FROM landed_pings
      WHERE longitude IS NOT NULL AND latitude IS NOT NULL AND longitude <> 0 AND latitude <> 0 AND {extra})
    WHERE rn = 1
"""


_DEDUPED = _deduped()

# Keyed path number of every deduplicated ping: a new path after a gap of more than 600 s.
_KEYED = f"""
    WITH d AS ({_DEDUPED}),
    g AS (
      SELECT *, CAST(epoch(event_ts) AS BIGINT) AS ts,
             CASE WHEN lag(event_ts) OVER w IS NULL
                    OR epoch(event_ts) - epoch(lag(event_ts) OVER w) > 600 THEN 1 ELSE 0 END AS brk
      FROM d WINDOW w AS (PARTITION BY agency_id, vehicle_id, route_id, run_id ORDER BY event_ts))
    SELECT *, sum(brk) OVER (PARTITION BY agency_id, vehicle_id, route_id, run_id ORDER BY event_ts
                             ROWS UNBOUNDED PRECEDING) AS seg
    FROM g
"""

# Per-vehicle path number: a new path on a route or run change or a gap of 600 s or more.
def _by_vehicle(extra: str = "TRUE") -> str:
    return f"""
    WITH d AS ({_deduped(extra)}),
    g AS (
      SELECT *, CAST(epoch(event_ts) AS BIGINT) AS ts,
             CASE WHEN lag(event_ts) OVER w IS NULL
                    OR epoch(event_ts) - epoch(lag(event_ts) OVER w) >= 600
                    OR route_id IS DISTINCT FROM lag(route_id) OVER w
                    OR run_id IS DISTINCT FROM lag(run_id) OVER w THEN 1 ELSE 0 END AS brk
      FROM d WINDOW w AS (PARTITION BY agency_id, vehicle_id ORDER BY event_ts, route_id, run_id NULLS FIRST))
    SELECT *, sum(brk) OVER (PARTITION BY agency_id, vehicle_id
                             ORDER BY event_ts, route_id, run_id NULLS FIRST ROWS UNBOUNDED PRECEDING) AS seg
    FROM g
"""


_BY_VEHICLE = _by_vehicle()


def _paths(points: str, group: str) -> str:
    return f"""
    WITH s AS ({points})
    SELECT agency_id, vehicle_id, route_id, run_id,
           CAST(timezone('America/Los_Angeles', to_timestamp(min(ts))) AS DATE) AS local_date,
           min(ts) AS start_ts, max(ts) AS latest_ts, count(*) AS n_points,
           list(struct_pack(lng := longitude, lat := latitude, alt := CAST(0.0 AS DOUBLE), ts := ts) ORDER BY ts) AS coordinates
    FROM s GROUP BY {group}
    """


# Every keyed path of the lake.
KEYED_PATHS_SQL = _paths(_KEYED, "agency_id, vehicle_id, route_id, run_id, seg")

# Every per-vehicle path of the lake.
VEHICLE_PATHS_SQL = _paths(_BY_VEHICLE, "agency_id, vehicle_id, seg, route_id, run_id")

# One valid ping per path key and second.
PING_DEDUP_SQL = f"""
    SELECT agency_id, vehicle_id, route_id, run_id, event_ts, longitude, latitude, file_epoch,
           seconds_since_report FROM ({_DEDUPED})
"""

# Landed rows without zero or missing fixes (either axis).
DROP_ZERO_PINGS_SQL = """
    SELECT * FROM landed_pings
    WHERE longitude IS NOT NULL AND latitude IS NOT NULL AND longitude <> 0 AND latitude <> 0
"""

# One valid ping per agency, vehicle and minute of report time.
POLL_DEDUP_SQL = """
    SELECT agency_id, vehicle_id, bucket_start, route_id, run_id, event_ts, longitude, latitude FROM (
      SELECT agency_id, id AS vehicle_id, to_timestamp(floor(epoch(event_ts) / 60) * 60) AS bucket_start,
             route_id, run_id, event_ts, longitude, latitude,
             row_number() OVER (PARTITION BY agency_id, id, floor(epoch(event_ts) / 60)
                                ORDER BY event_ts, file_epoch, longitude, latitude, route_id,
                                         run_id NULLS FIRST) AS rn
      FROM landed_pings
      WHERE longitude IS NOT NULL AND latitude IS NOT NULL AND longitude <> 0 AND latitude <> 0)
    WHERE rn = 1
"""

# Statistics of every keyed path.
PATH_STATS_SQL = f"""
    WITH s AS ({_KEYED}),
    g AS (SELECT *, ts - lag(ts) OVER (PARTITION BY agency_id, vehicle_id, route_id, run_id, seg
                                       ORDER BY ts) AS gap FROM s)
    SELECT agency_id, vehicle_id, route_id, run_id,
           CAST(timezone('America/Los_Angeles', to_timestamp(min(ts))) AS DATE) AS local_date,
           min(ts) AS start_ts, max(ts) AS latest_ts, max(ts) - min(ts) AS duration_s, count(*) AS n_points,
           coalesce(max(gap), 0) AS max_gap_s, min(longitude) AS min_lng, max(longitude) AS max_lng,
           min(latitude) AS min_lat, max(latitude) AS max_lat
    FROM g GROUP BY agency_id, vehicle_id, route_id, run_id, seg
"""

# Keyed path counts per agency under several gaps.
GAP_SWEEP_SQL = f"""
    WITH d AS ({_DEDUPED}), gaps AS (SELECT unnest([300, 600, 900, 1800]) AS gap_s),
    g AS (
      SELECT d.*, gap_s,
             CASE WHEN lag(event_ts) OVER w IS NULL
                    OR epoch(event_ts) - epoch(lag(event_ts) OVER w) > gap_s THEN 1 ELSE 0 END AS brk
      FROM d CROSS JOIN gaps
      WINDOW w AS (PARTITION BY gap_s, agency_id, vehicle_id, route_id, run_id ORDER BY event_ts)),
    p AS (SELECT agency_id, gap_s, sum(brk) OVER (PARTITION BY gap_s, agency_id, vehicle_id, route_id, run_id
                 ORDER BY event_ts ROWS UNBOUNDED PRECEDING) AS seg, vehicle_id, route_id, run_id FROM g),
    n AS (SELECT agency_id, gap_s, count(*) AS n FROM p GROUP BY agency_id, gap_s, vehicle_id, route_id, run_id, seg)
    SELECT agency_id, CAST(gap_s AS INTEGER) AS gap_s, count(*) AS paths,
           CAST(sum(CASE WHEN n = 1 THEN 1 ELSE 0 END) AS BIGINT) AS single_point_paths,
           sum(n) / count(*) AS mean_points
    FROM n GROUP BY agency_id, gap_s
"""

# Keyed path counts by size bucket.
PATH_LENGTH_SQL = f"""
    WITH s AS ({_KEYED}),
    n AS (SELECT agency_id, count(*) AS n FROM s GROUP BY agency_id, vehicle_id, route_id, run_id, seg)
    SELECT agency_id, CASE WHEN n = 1 THEN '1' WHEN n = 2 THEN '2' WHEN n < 10 THEN '3-9'
                           WHEN n < 30 THEN '10-29' WHEN n < 100 THEN '30-99' ELSE '100+' END AS bucket,
           count(*) AS paths, CAST(sum(n) AS BIGINT) AS points
    FROM n GROUP BY ALL
"""

# Rows per poll-date directory and Pacific service date.
SERVICE_DATE_CROSSCHECK_SQL = """
    SELECT agency_id, CAST(local_date AS DATE) AS local_date,
           CAST(timezone('America/Los_Angeles', event_ts) AS DATE) AS service_date,
           count(*) AS pings, count(DISTINCT id) AS vehicles
    FROM landed_pings GROUP BY ALL
"""

# Vehicles and valid pings per route and UTC hour.
ROUTE_HOURLY_LOAD_SQL = f"""
    WITH d AS ({_DEDUPED})
    SELECT agency_id, route_id, date_trunc('hour', event_ts) AS hour_start,
           CAST(hour(timezone('America/Los_Angeles', date_trunc('hour', event_ts))) AS INTEGER) AS local_hour,
           count(DISTINCT vehicle_id) AS vehicles, count(*) AS pings
    FROM d GROUP BY agency_id, route_id, date_trunc('hour', event_ts)
"""


# Each agency's current route catalog: its newest valid refresh, names by last occurrence.
_CATALOG = """
    WITH s AS (SELECT *, CASE WHEN json_valid(body) THEN body ELSE 'null' END AS doc FROM route_responses),
    v AS (
      SELECT agency_id, response_id, received_ts, doc AS body FROM s
      WHERE http_status = 200 AND json_type(doc) = 'OBJECT'),
    n AS (
      SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY agency_id
                                                   ORDER BY received_ts DESC, response_id DESC) AS rn FROM v)
      WHERE rn = 1),
    items AS (
      SELECT n.agency_id, n.received_ts, t.i AS pos,
             json_extract_string(n.body, '$.items[' || t.i || '].id') AS route_id,
             json_extract_string(n.body, '$.items[' || t.i || '].display_name') AS name
      FROM n, LATERAL (SELECT unnest(range(CAST(coalesce(json_array_length(n.body, '$.items'), 0) AS BIGINT)))
                       AS i) t)
    SELECT agency_id, route_id, max_by(name, pos) AS name, any_value(received_ts) AS refreshed_ts
    FROM items WHERE route_id IS NOT NULL GROUP BY agency_id, route_id
"""

# Each agency's current catalog (newest valid route refresh).
ROUTE_CATALOG_SQL = _CATALOG

# Keyed path summaries (start, end, points) with their Pacific date.
_KEYED_SUMMARY = f"""
    WITH s AS ({_KEYED})
    SELECT agency_id, vehicle_id, route_id, run_id, min(ts) AS start_ts, max(ts) AS latest_ts, count(*) AS n_points,
           CAST(timezone('America/Los_Angeles', to_timestamp(min(ts))) AS DATE) AS local_date,
           CAST(timezone('America/Los_Angeles', to_timestamp(max(ts))) AS DATE) AS end_date
    FROM s GROUP BY agency_id, vehicle_id, route_id, run_id, seg
"""

# Per agency and service day: raw rows, valid pings, vehicles, routes, keyed paths and their time.
FLEET_DAILY_SUMMARY_SQL = f"""
    WITH raw AS (
      SELECT agency_id, CAST(timezone('America/Los_Angeles', event_ts) AS DATE) AS service_date,
             count(*) AS raw_rows FROM landed_pings GROUP BY ALL),
    d AS ({_DEDUPED}),
    valid AS (
      SELECT agency_id, CAST(timezone('America/Los_Angeles', event_ts) AS DATE) AS service_date,
             count(*) AS valid_pings, count(DISTINCT vehicle_id) AS vehicles, count(DISTINCT route_id) AS routes
      FROM d GROUP BY ALL),
    p AS (
      SELECT agency_id, local_date AS service_date, count(*) AS paths, sum(latest_ts - start_ts) AS path_seconds
      FROM ({_KEYED_SUMMARY}) GROUP BY ALL)
    SELECT raw.agency_id, raw.service_date, raw_rows, coalesce(valid_pings, 0) AS valid_pings,
           coalesce(vehicles, 0) AS vehicles, coalesce(routes, 0) AS routes, coalesce(paths, 0) AS paths,
           CAST(coalesce(path_seconds, 0) AS BIGINT) AS path_seconds
    FROM raw LEFT JOIN valid USING (agency_id, service_date) LEFT JOIN p USING (agency_id, service_date)
"""

# Per route and service day: vehicles, pings, keyed paths, first and last report, catalog listing.
ROUTE_DAILY_ACTIVITY_SQL = f"""
    WITH d AS ({_DEDUPED}),
    a AS (
      SELECT agency_id, route_id, CAST(timezone('America/Los_Angeles', event_ts) AS DATE) AS service_date,
             count(DISTINCT vehicle_id) AS vehicles, count(*) AS pings, min(event_ts) AS first_ts,
             max(event_ts) AS last_ts
      FROM d GROUP BY ALL),
    p AS (SELECT agency_id, route_id, local_date AS service_date, count(*) AS paths
          FROM ({_KEYED_SUMMARY}) GROUP BY ALL),
    c AS ({_CATALOG})
    SELECT a.agency_id, a.route_id, a.service_date, vehicles, pings, coalesce(paths, 0) AS paths, first_ts, last_ts,
           c.route_id IS NOT NULL AS on_catalog
    FROM a LEFT JOIN p USING (agency_id, route_id, service_date)
    LEFT JOIN c ON c.agency_id = a.agency_id AND c.route_id = a.route_id
"""

# Per vehicle and service day: pings, routes, keyed paths, seconds in service, first and last report.
VEHICLE_DAILY_ACTIVITY_SQL = f"""
    WITH d AS ({_DEDUPED}),
    a AS (
      SELECT agency_id, vehicle_id, CAST(timezone('America/Los_Angeles', event_ts) AS DATE) AS service_date,
             count(*) AS pings, count(DISTINCT route_id) AS routes, min(event_ts) AS first_ts, max(event_ts) AS last_ts
      FROM d GROUP BY ALL),
    p AS (SELECT agency_id, vehicle_id, local_date AS service_date, count(*) AS paths,
                 sum(latest_ts - start_ts) AS service_seconds
          FROM ({_KEYED_SUMMARY}) GROUP BY ALL)
    SELECT a.agency_id, a.vehicle_id, a.service_date, pings, routes, coalesce(paths, 0) AS paths,
           CAST(coalesce(service_seconds, 0) AS BIGINT) AS service_seconds, first_ts, last_ts
    FROM a LEFT JOIN p USING (agency_id, vehicle_id, service_date)
"""

# Keyed paths whose first and last points fall on different Pacific dates.
MIDNIGHT_SPANNING_SQL = f"""
    SELECT agency_id, vehicle_id, route_id, run_id, local_date, end_date, start_ts, latest_ts, n_points
    FROM ({_KEYED_SUMMARY}) WHERE local_date <> end_date
"""

# Layovers between consecutive per-vehicle paths.
VEHICLE_LAYOVERS_SQL = f"""
    WITH s AS ({_BY_VEHICLE}),
    p AS (SELECT agency_id, vehicle_id, seg, any_value(route_id) AS route_id, any_value(run_id) AS run_id,
                 min(ts) AS start_ts, max(ts) AS end_ts
          FROM s GROUP BY agency_id, vehicle_id, seg),
    l AS (SELECT *, lead(start_ts) OVER w AS next_start_ts, lead(route_id) OVER w AS to_route,
                 lead(run_id) OVER w AS to_run, lead(seg) OVER w AS next_seg
          FROM p WINDOW w AS (PARTITION BY agency_id, vehicle_id ORDER BY seg))
    SELECT agency_id, vehicle_id, end_ts, next_start_ts, next_start_ts - end_ts AS layover_s,
           route_id AS from_route, run_id AS from_run, to_route, to_run
    FROM l WHERE next_seg IS NOT NULL
"""

# Each vehicle's last valid report at 2026-03-09 08:00 UTC.
VEHICLE_LAST_SEEN_SQL = """
    SELECT agency_id, vehicle_id, last_ts, route_id, run_id, longitude, latitude, silent_s FROM (
      SELECT agency_id, id AS vehicle_id, event_ts AS last_ts, route_id, run_id, longitude, latitude,
             1773043200 - CAST(epoch(event_ts) AS BIGINT) AS silent_s,
             row_number() OVER (PARTITION BY agency_id, id ORDER BY event_ts DESC, file_epoch DESC, route_id,
                                run_id NULLS FIRST, longitude, latitude) AS rn
      FROM landed_pings
      WHERE longitude IS NOT NULL AND latitude IS NOT NULL AND longitude <> 0 AND latitude <> 0
        AND epoch(event_ts) <= 1773043200)
    WHERE rn = 1
"""

# Path key and second pairs with two or more distinct valid positions.
CONFLICTING_REPORTS_SQL = """
    WITH v AS (
      SELECT agency_id, id AS vehicle_id, route_id, run_id, event_ts, longitude, latitude, file_epoch
      FROM landed_pings
      WHERE longitude IS NOT NULL AND latitude IS NOT NULL AND longitude <> 0 AND latitude <> 0),
    k AS (
      SELECT agency_id, vehicle_id, route_id, run_id, event_ts, count(DISTINCT (longitude, latitude)) AS positions,
             count(*) AS rows, arg_min((longitude, latitude), (file_epoch, longitude, latitude)) AS kept
      FROM v GROUP BY agency_id, vehicle_id, route_id, run_id, event_ts)
    SELECT agency_id, vehicle_id, route_id, run_id, event_ts, positions, rows,
           kept[1] AS kept_longitude, kept[2] AS kept_latitude
    FROM k WHERE positions >= 2
"""

# Pairs of one vehicle's keyed paths with different route or run that overlap in time.
OVERLAPPING_PATHS_SQL = f"""
    WITH p AS ({_KEYED_SUMMARY})
    SELECT a.agency_id, a.vehicle_id, a.route_id AS a_route, a.run_id AS a_run, a.start_ts AS a_start,
           b.route_id AS b_route, b.run_id AS b_run, b.start_ts AS b_start,
           least(a.latest_ts, b.latest_ts) - greatest(a.start_ts, b.start_ts) AS overlap_s
    FROM p a JOIN p b ON a.agency_id = b.agency_id AND a.vehicle_id = b.vehicle_id
     AND (a.route_id <> b.route_id OR a.run_id IS DISTINCT FROM b.run_id)
     AND a.start_ts <= b.latest_ts AND b.start_ts <= a.latest_ts
     AND (a.start_ts < b.start_ts OR (a.start_ts = b.start_ts AND (a.route_id < b.route_id
          OR (a.route_id = b.route_id AND (a.run_id IS NULL OR a.run_id < b.run_id)))))
"""

# Valid deduplicated pings and vehicles per agency, UTC hour and 0.01-degree cell.
PING_GRID_DENSITY_SQL = f"""
    WITH d AS ({_DEDUPED})
    SELECT agency_id, date_trunc('hour', event_ts) AS hour, CAST(floor(longitude * 100) AS INTEGER) AS cell_x,
           CAST(floor(latitude * 100) AS INTEGER) AS cell_y, count(*) AS pings, count(DISTINCT vehicle_id) AS vehicles
    FROM d GROUP BY ALL
"""

# Each agency's five busiest routes per service day.
TOP_ROUTES_SQL = """
    WITH c AS (
      SELECT agency_id, CAST(timezone('America/Los_Angeles', event_ts) AS DATE) AS service_date, route_id,
             count(DISTINCT id) AS vehicles, count(*) AS pings
      FROM landed_pings
      WHERE longitude IS NOT NULL AND latitude IS NOT NULL AND longitude <> 0 AND latitude <> 0
      GROUP BY ALL),
    r AS (SELECT *, CAST(row_number() OVER (PARTITION BY agency_id, service_date
                                            ORDER BY vehicles DESC, pings DESC, route_id) AS INTEGER) AS rank FROM c)
    SELECT agency_id, service_date, rank, route_id, vehicles, pings FROM r WHERE rank <= 5
"""

# Every point of every keyed path with its place.
REBUILT_PATH_POINTS_SQL = f"""
    WITH s AS ({_KEYED})
    SELECT agency_id, vehicle_id, route_id, run_id,
           CAST(timezone('America/Los_Angeles', to_timestamp(min(ts) OVER k)) AS DATE) AS local_date,
           min(ts) OVER k AS start_ts, CAST(row_number() OVER (PARTITION BY agency_id, vehicle_id, route_id, run_id,
                                                                seg ORDER BY ts) - 1 AS INTEGER) AS pos,
           ts, longitude AS lng, latitude AS lat
    FROM s WINDOW k AS (PARTITION BY agency_id, vehicle_id, route_id, run_id, seg)
"""

# Completed keyed paths of cvt-bus dated 2026-03-08 on catalog routes with three or more points.
DAY_PATHS_ON_CATALOG_SQL = f"""
    WITH p AS ({KEYED_PATHS_SQL}), c AS ({_CATALOG})
    SELECT p.* FROM p
    WHERE p.agency_id = 'cvt-bus' AND p.local_date = DATE '2026-03-08' AND p.latest_ts + 600 <= 1773043200
      AND p.n_points >= 3
      AND EXISTS (SELECT 1 FROM c WHERE c.agency_id = p.agency_id AND c.route_id = p.route_id)
"""

# Keyed paths dated 2026-03-07.
SERVICE_DATE_BACKFILL_SQL = f"""
    SELECT * FROM ({KEYED_PATHS_SQL}) WHERE local_date = DATE '2026-03-07'
"""

# Catalog routes against valid lake pings, both ways.
CATALOG_COVERAGE_SQL = f"""
    WITH c AS ({_CATALOG}),
    s AS (SELECT agency_id, route_id, count(*) AS pings, count(DISTINCT id) AS vehicles FROM landed_pings
          WHERE longitude IS NOT NULL AND latitude IS NOT NULL AND longitude <> 0 AND latitude <> 0
            AND agency_id IN ('cvt-bus', 'cvt-rail')
          GROUP BY ALL)
    SELECT coalesce(s.agency_id, c.agency_id) AS agency_id, coalesce(s.route_id, c.route_id) AS route_id,
           c.route_id IS NOT NULL AS in_catalog, c.name, coalesce(s.pings, 0) AS pings,
           coalesce(s.vehicles, 0) AS vehicles
    FROM s FULL OUTER JOIN (SELECT * FROM c WHERE agency_id IN ('cvt-bus', 'cvt-rail')) c
      ON s.agency_id = c.agency_id AND s.route_id = c.route_id
"""

# Stored paths of cvt-bus on 2026-03-06, route 020.
PATHS_FILTER_SQL = """
    SELECT agency_id, local_date, id, route_id, run_id, latest_ts, coordinates FROM stored_paths
    WHERE agency_id = 'cvt-bus' AND local_date = '2026-03-06' AND route_id = '020'
"""

# Stored paths of cvt-bus on 2026-03-06 on routes of its current catalog.
PATHS_BY_DATE_CATALOG_SQL = f"""
    WITH c AS ({_CATALOG})
    SELECT p.agency_id, p.local_date, p.id, p.route_id, p.run_id, p.latest_ts, p.coordinates FROM stored_paths p
    WHERE p.agency_id = 'cvt-bus' AND p.local_date = '2026-03-06'
      AND EXISTS (SELECT 1 FROM c WHERE c.agency_id = p.agency_id AND c.route_id = p.route_id)
"""

# Distinct stored paths with their current catalog route name.
STORED_PATHS_WITH_ROUTE_NAMES_SQL = f"""
    WITH c AS ({_CATALOG}), d AS (SELECT DISTINCT * FROM stored_paths)
    SELECT d.agency_id, d.local_date, d.id AS vehicle_id, d.route_id, d.run_id, c.name AS route_name,
           d.coordinates[1].ts AS start_ts, d.latest_ts, CAST(len(d.coordinates) AS BIGINT) AS n_points
    FROM d LEFT JOIN c ON c.agency_id = d.agency_id AND c.route_id = d.route_id
"""

# One row per point of each distinct stored path.
STORED_PATH_POINTS_SQL = """
    WITH d AS (SELECT DISTINCT * FROM stored_paths),
    e AS (SELECT agency_id, id AS vehicle_id, route_id, run_id, local_date, coordinates[1].ts AS path_start_ts,
                 unnest(coordinates) AS p, unnest(range(CAST(len(coordinates) AS BIGINT))) AS pos FROM d)
    SELECT agency_id, vehicle_id, route_id, run_id, local_date, path_start_ts, CAST(pos AS INTEGER) AS pos,
           p.lng AS lng, p.lat AS lat, p.ts AS ts
    FROM e
"""

# The newest saved open path of each vehicle, as stored.
ACTIVE_PATHS_CURRENT_SQL = """
    WITH n AS (SELECT agency_id, max(saved_ts) AS saved_ts FROM open_paths GROUP BY agency_id),
    s AS (SELECT DISTINCT ON (o.agency_id, o.vehicle_id) o.* FROM open_paths o JOIN n USING (agency_id, saved_ts))
    SELECT agency_id, vehicle_id, route_id, CASE WHEN run_id <> 'NONE' THEN run_id END AS run_id, local_iso_date,
           coordinates, coordinates[-1].ts AS last_ts, CAST(len(coordinates) AS BIGINT) AS n_points, saved_ts
    FROM s
"""

# Saved open paths swept at their save time.
EXPIRE_IDLE_PATHS_SQL = """
    WITH n AS (SELECT agency_id, max(saved_ts) AS saved_ts FROM open_paths GROUP BY agency_id),
    s AS (SELECT DISTINCT ON (o.agency_id, o.vehicle_id) o.* FROM open_paths o JOIN n USING (agency_id, saved_ts))
    SELECT agency_id, vehicle_id, route_id, run_id, coordinates[-1].ts AS last_ts,
           CASE WHEN coordinates[-1].ts + 600 > epoch(saved_ts) THEN 'open' ELSE 'closed' END AS status
    FROM s
"""


# Lake dirt per agency and poll hour.
FEED_QUALITY_SQL = """
    WITH l AS (SELECT *, date_trunc('hour', to_timestamp(file_epoch)) AS hour FROM landed_pings),
    c AS (
      SELECT agency_id, hour, id, route_id, run_id, event_ts FROM l
      WHERE longitude IS NOT NULL AND latitude IS NOT NULL AND longitude <> 0 AND latitude <> 0
      GROUP BY ALL HAVING count(DISTINCT (longitude, latitude)) >= 2),
    cc AS (SELECT agency_id, hour, count(*) AS conflicts FROM c GROUP BY ALL),
    r AS (
      SELECT agency_id, hour, count(*) AS rows,
             count(*) - count(DISTINCT (agency_id, local_date, file_epoch, id, route_id, run_id, longitude, latitude,
                                        seconds_since_report, heading, predictable, event_ts)) AS exact_repeats,
             count(*) - count(DISTINCT (id, route_id, run_id, event_ts)) AS repeated_reports,
             count(*) FILTER (WHERE longitude IS NULL OR latitude IS NULL OR longitude = 0 OR latitude = 0)
               AS bad_fixes,
             count(*) FILTER (WHERE run_id IS NULL) AS null_runs,
             count(*) FILTER (WHERE seconds_since_report > 600) AS stale
      FROM l GROUP BY ALL)
    SELECT r.agency_id, r.hour, rows, exact_repeats, repeated_reports, bad_fixes, null_runs,
           coalesce(conflicts, 0) AS conflicts, stale
    FROM r LEFT JOIN cc USING (agency_id, hour)
"""

# Distinct stored paths gathered per agency, route and stored date.
PATH_BUCKETS_SQL = """
    WITH d AS (SELECT DISTINCT * FROM stored_paths)
    SELECT agency_id || '$' || route_id AS pk, 'paths$' || local_date AS sk, agency_id, route_id, local_date,
           count(*) AS n_paths,
           list(struct_pack(vehicle_id := id, run_id := run_id, start_ts := coordinates[1].ts, latest_ts := latest_ts,
                            n_points := CAST(len(coordinates) AS BIGINT))
                ORDER BY coordinates[1].ts, id, run_id NULLS FIRST, latest_ts, len(coordinates)) AS paths
    FROM d GROUP BY agency_id, route_id, local_date
"""

# Clean stored points: distinct rows, no zero axis, one point per key and second.
_STORED_POINTS = """
    SELECT agency_id, id AS vehicle_id, route_id, run_id, c.ts AS ts, c.lng AS longitude, c.lat AS latitude
    FROM (SELECT *, unnest(coordinates) AS c FROM (SELECT DISTINCT * FROM stored_paths))
    WHERE c.lng <> 0 AND c.lat <> 0
"""


def _segmented(points: str, order: str) -> str:
    return f"""
    WITH q AS (
      SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY agency_id, vehicle_id, route_id, run_id, ts ORDER BY {order}) AS rn
        FROM ({points})) WHERE rn = 1),
    g AS (
      SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > 600 THEN 1 ELSE 0 END AS brk
      FROM q WINDOW w AS (PARTITION BY agency_id, vehicle_id, route_id, run_id ORDER BY ts))
    SELECT *, sum(brk) OVER (PARTITION BY agency_id, vehicle_id, route_id, run_id ORDER BY ts
                             ROWS UNBOUNDED PRECEDING) AS seg
    FROM g
    """


# Stored paths rebuilt from their pooled clean points.
STORED_PATH_COMPACTION_SQL = _paths(_segmented(_STORED_POINTS, "longitude, latitude"),
                                    "agency_id, vehicle_id, route_id, run_id, seg")

# Stored paths of keys with late pings before 2026-03-07 08:00 UTC, rebuilt with those pings.
MERGE_LATE_PINGS_SQL = f"""
    WITH sp AS (SELECT *, 0 AS src, CAST(NULL AS BIGINT) AS file_epoch FROM ({_STORED_POINTS})),
    lp AS (
      SELECT agency_id, id AS vehicle_id, route_id, run_id, CAST(epoch(event_ts) AS BIGINT) AS ts, longitude,
             latitude, 1 AS src, file_epoch
      FROM landed_pings
      WHERE event_ts < TIMESTAMPTZ '2026-03-07 08:00:00+00' AND longitude IS NOT NULL AND latitude IS NOT NULL
        AND longitude <> 0 AND latitude <> 0),
    k AS (SELECT agency_id, vehicle_id, route_id, run_id FROM sp
          INTERSECT SELECT agency_id, vehicle_id, route_id, run_id FROM lp),
    pool AS (
      SELECT x.* FROM (SELECT * FROM sp UNION ALL SELECT * FROM lp) x JOIN k
        ON x.agency_id = k.agency_id AND x.vehicle_id = k.vehicle_id AND x.route_id = k.route_id
       AND x.run_id IS NOT DISTINCT FROM k.run_id),
    s AS ({_segmented("SELECT * FROM pool", "src, file_epoch NULLS FIRST, longitude, latitude")})
    SELECT agency_id, vehicle_id, route_id, run_id,
           CAST(timezone('America/Los_Angeles', to_timestamp(min(ts))) AS DATE) AS local_date,
           min(ts) AS start_ts, max(ts) AS latest_ts, count(*) AS n_points,
           list(struct_pack(lng := longitude, lat := latitude, alt := CAST(0.0 AS DOUBLE), ts := ts) ORDER BY ts)
             AS coordinates,
           CAST(sum(src) AS BIGINT) AS n_added
    FROM s GROUP BY agency_id, vehicle_id, route_id, run_id, seg
"""

# Completed keyed paths at 2026-03-09 08:00 UTC plus stored paths no new path replaces.
COMPLETED_PATHS_MERGE_SQL = f"""
    WITH n AS (SELECT * FROM ({KEYED_PATHS_SQL}) WHERE latest_ts + 600 <= 1773043200),
    o AS (
      SELECT agency_id, id AS vehicle_id, route_id, run_id, CAST(local_date AS DATE) AS local_date,
             coordinates[1].ts AS start_ts, latest_ts, CAST(len(coordinates) AS BIGINT) AS n_points, coordinates
      FROM (SELECT DISTINCT * FROM stored_paths))
    SELECT * FROM n
    UNION ALL
    SELECT * FROM o WHERE NOT EXISTS (
      SELECT 1 FROM n WHERE n.agency_id = o.agency_id AND n.vehicle_id = o.vehicle_id AND n.route_id = o.route_id
        AND n.run_id IS NOT DISTINCT FROM o.run_id AND n.start_ts = o.start_ts)
"""

# Each vehicle's per-vehicle path still live at 2026-03-09 08:00 UTC, from pings up to then.
LIVE_PATHS_AT_SQL = f"""
    WITH p AS ({_paths(_by_vehicle("epoch(event_ts) <= 1773043200"), "agency_id, vehicle_id, seg, route_id, run_id")}),
    r AS (SELECT *, row_number() OVER (PARTITION BY agency_id, vehicle_id ORDER BY start_ts DESC, route_id DESC,
                                        run_id DESC NULLS LAST) AS rn FROM p)
    SELECT * EXCLUDE (rn) FROM r WHERE rn = 1 AND latest_ts + 600 > 1773043200
"""

# Queue messages decoded from their earliest delivery, readable bodies only.
PING_MESSAGE_DECODE_SQL = """
    WITH f AS (
      SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY received_ts, body) AS rn FROM ping_messages)
      WHERE rn = 1),
    d AS (SELECT *, CASE WHEN json_valid(body) THEN body ELSE 'null' END AS doc FROM f),
    ok AS (
      SELECT * EXCLUDE (doc), doc AS body_doc FROM d
      WHERE json_type(doc) = 'ARRAY' AND json_array_length(CASE WHEN json_type(doc) = 'ARRAY' THEN doc ELSE '[]' END) = 3
        AND json_type(doc, '$[0]') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
        AND json_type(doc, '$[1]') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
        AND json_type(doc, '$[2]') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT'))
    SELECT message_id, attributes['agency_id'] AS agency_id, attributes['vehicle_id'] AS vehicle_id,
           attributes['route_id'] AS route_id,
           CASE WHEN attributes['run_id'] <> 'NONE' THEN attributes['run_id'] END AS run_id,
           attributes['local_iso_date'] AS local_iso_date,
           CAST(json_extract(body_doc, '$[0]') AS DOUBLE) AS longitude,
           CAST(json_extract(body_doc, '$[1]') AS DOUBLE) AS latitude,
           CAST(json_extract(body_doc, '$[2]') AS DOUBLE) AS ts, received_ts
    FROM ok
"""


# Raw feed health per agency and receipt hour.
FEED_RESPONSE_HEALTH_SQL = r"""
    WITH v AS (SELECT *, CASE WHEN json_valid(body) THEN body ELSE 'null' END AS doc FROM feed_responses),
    r AS (SELECT *, json_type(doc) = 'OBJECT' AS obj FROM v),
    x AS (
      SELECT agency_id, received_ts, obj,
             CASE WHEN obj THEN coalesce(json_array_length(CASE WHEN obj THEN doc ELSE '{}' END, '$.items'), 0)
             END AS n,
             received_ts > min(received_ts) OVER (PARTITION BY agency_id, division, date_header, body) AS retry,
             date_header IS NULL
               OR NOT regexp_matches(date_header, '^[A-Z][a-z]{2}, \d{2} [A-Z][a-z]{2} \d{4} \d{2}:\d{2}:\d{2} GMT$')
               OR try_strptime(date_header, '%a, %d %b %Y %H:%M:%S GMT') IS NULL AS bad_header
      FROM r)
    SELECT agency_id, date_trunc('hour', received_ts) AS hour, count(*) AS responses,
           count(*) FILTER (WHERE obj AND n > 0) AS ok, count(*) FILTER (WHERE obj AND n = 0) AS empty,
           count(*) FILTER (WHERE NOT obj) AS bad_body,
           CAST(coalesce(sum(n) FILTER (WHERE obj AND n > 0), 0) AS BIGINT) AS items,
           count(*) FILTER (WHERE bad_header) AS bad_header, count(*) FILTER (WHERE retry) AS retries
    FROM x GROUP BY ALL
"""

PATH_SPEEDS_SQL = f"""
    WITH k AS ({_KEYED}),
    s AS (
      SELECT agency_id, vehicle_id, route_id, run_id, min(ts) OVER p AS start_ts,
             lag(ts) OVER w AS from_ts, ts AS to_ts, lag(longitude) OVER w AS from_lng, lag(latitude) OVER w AS from_lat,
             longitude AS to_lng, latitude AS to_lat
      FROM k WINDOW p AS (PARTITION BY agency_id, vehicle_id, route_id, run_id, seg),
                    w AS (PARTITION BY agency_id, vehicle_id, route_id, run_id, seg ORDER BY ts)),
    d AS (
      SELECT *, 2 * 6371000 * asin(sqrt(pow(sin(radians(to_lat - from_lat) / 2), 2)
             + cos(radians(from_lat)) * cos(radians(to_lat)) * pow(sin(radians(to_lng - from_lng) / 2), 2))) AS distance_m
      FROM s WHERE from_ts IS NOT NULL)
    SELECT *, distance_m / (to_ts - from_ts) AS speed_mps FROM d
"""

# Every minute from a ping up to, but not including, the vehicle's next one within 600 s.
ANIMATION_FRAMES_SQL = """
    WITH v AS (
      SELECT agency_id, id AS vehicle_id, route_id, run_id, longitude, latitude, CAST(epoch(event_ts) AS BIGINT) AS ts
      FROM landed_pings WHERE longitude <> 0 AND latitude <> 0
      QUALIFY row_number() OVER (PARTITION BY agency_id, id, event_ts
                                 ORDER BY file_epoch, longitude, latitude, route_id, run_id NULLS FIRST) = 1),
    n AS (
      SELECT *, lead(ts) OVER w AS to_ts, lead(longitude) OVER w AS to_lng, lead(latitude) OVER w AS to_lat
      FROM v WINDOW w AS (PARTITION BY agency_id, vehicle_id ORDER BY ts)),
    f AS (
      SELECT *, 60 * unnest(range(CAST(ceil(ts / 60) AS BIGINT),
                                  CAST(ceil(CASE WHEN to_ts - ts <= 600 THEN to_ts ELSE ts + 1 END / 60) AS BIGINT))) AS frame
      FROM n)
    SELECT agency_id, vehicle_id, to_timestamp(frame) AS frame_ts, route_id, run_id,
           CASE WHEN frame = ts THEN longitude ELSE longitude + (frame - ts) / (to_ts - ts) * (to_lng - longitude) END AS longitude,
           CASE WHEN frame = ts THEN latitude ELSE latitude + (frame - ts) / (to_ts - ts) * (to_lat - latitude) END AS latitude
    FROM f
"""

# Points of every keyed path with their cells of 0.01 degrees.
_CELLS = f"""
    SELECT *, CAST(floor(longitude * 100) AS INT) AS x, CAST(floor(latitude * 100) AS INT) AS y FROM ({_KEYED})
"""

ROUTE_HEADWAYS_SQL = f"""
    WITH s AS (
      SELECT agency_id, route_id, vehicle_id, ts, lag(x) OVER w AS from_x, lag(y) OVER w AS from_y, x AS to_x, y AS to_y
      FROM ({_CELLS}) WINDOW w AS (PARTITION BY agency_id, vehicle_id, route_id, run_id, seg ORDER BY ts)),
    p AS (
      SELECT *, lag(vehicle_id) OVER w AS before FROM s WHERE from_x <> to_x OR from_y <> to_y
      WINDOW w AS (PARTITION BY agency_id, route_id, from_x, from_y, to_x, to_y ORDER BY ts, vehicle_id)),
    c AS (
      SELECT *, lag(vehicle_id) OVER w AS previous_vehicle_id, lag(ts) OVER w AS previous_ts
      FROM p WHERE before IS DISTINCT FROM vehicle_id
      WINDOW w AS (PARTITION BY agency_id, route_id, from_x, from_y, to_x, to_y ORDER BY ts, vehicle_id))
    SELECT agency_id, route_id, from_x, from_y, to_x, to_y, ts AS passed_ts, vehicle_id, previous_vehicle_id,
           ts - previous_ts AS headway_s
    FROM c WHERE previous_ts IS NOT NULL
"""

ROUTE_TRAVEL_TIMES_SQL = f"""
    WITH p AS (
      SELECT *, lead(ts) OVER w AS next_ts, lag(ts) OVER w AS last_ts FROM ({_CELLS})
      WINDOW w AS (PARTITION BY agency_id, vehicle_id, route_id, run_id, seg, x, y ORDER BY ts))
    SELECT a.agency_id, a.route_id,
           CAST(hour(timezone('America/Los_Angeles', to_timestamp(a.ts))) AS INT) AS local_hour,
           a.x AS from_x, a.y AS from_y, b.x AS to_x, b.y AS to_y, count(*) AS rides, median(b.ts - a.ts) AS median_s
    FROM p a JOIN p b ON a.agency_id = b.agency_id AND a.vehicle_id = b.vehicle_id AND a.route_id = b.route_id
      AND a.run_id IS NOT DISTINCT FROM b.run_id AND a.seg = b.seg AND a.ts < b.ts
    WHERE b.ts < coalesce(a.next_ts, b.ts + 1) AND a.ts > coalesce(b.last_ts, a.ts - 1)
    GROUP BY ALL
"""

PING_LAKE_COMPACTION_SQL = "SELECT DISTINCT * FROM landed_pings"

BY_QUERY = {
    "fleet_animation_frames": ANIMATION_FRAMES_SQL,
    "route_headways": ROUTE_HEADWAYS_SQL,
    "route_travel_times": ROUTE_TRAVEL_TIMES_SQL,
    "ping_lake_compaction": PING_LAKE_COMPACTION_SQL,
    "batch_paths_rebuild": KEYED_PATHS_SQL,
    "build_paths_by_vehicle": VEHICLE_PATHS_SQL,
    "ping_dedup": PING_DEDUP_SQL,
    "drop_zero_pings": DROP_ZERO_PINGS_SQL,
    "poll_dedup_pings": POLL_DEDUP_SQL,
    "path_stats": PATH_STATS_SQL,
    "gap_threshold_sweep": GAP_SWEEP_SQL,
    "path_length_distribution": PATH_LENGTH_SQL,
    "service_date_crosscheck": SERVICE_DATE_CROSSCHECK_SQL,
    "route_hourly_load": ROUTE_HOURLY_LOAD_SQL,
    "route_catalog_refresh": ROUTE_CATALOG_SQL,
    "fleet_daily_summary": FLEET_DAILY_SUMMARY_SQL,
    "route_daily_activity": ROUTE_DAILY_ACTIVITY_SQL,
    "vehicle_daily_activity": VEHICLE_DAILY_ACTIVITY_SQL,
    "midnight_spanning_paths": MIDNIGHT_SPANNING_SQL,
    "vehicle_layovers": VEHICLE_LAYOVERS_SQL,
    "vehicle_last_seen": VEHICLE_LAST_SEEN_SQL,
    "conflicting_reports": CONFLICTING_REPORTS_SQL,
    "overlapping_paths": OVERLAPPING_PATHS_SQL,
    "ping_grid_density": PING_GRID_DENSITY_SQL,
    "top_routes_by_vehicles": TOP_ROUTES_SQL,
    "rebuilt_path_points": REBUILT_PATH_POINTS_SQL,
    "day_paths_on_catalog_routes": DAY_PATHS_ON_CATALOG_SQL,
    "service_date_backfill": SERVICE_DATE_BACKFILL_SQL,
    "catalog_coverage": CATALOG_COVERAGE_SQL,
    "paths_filter": PATHS_FILTER_SQL,
    "paths_by_date_catalog": PATHS_BY_DATE_CATALOG_SQL,
    "stored_paths_with_route_names": STORED_PATHS_WITH_ROUTE_NAMES_SQL,
    "stored_path_points": STORED_PATH_POINTS_SQL,
    "feed_quality_report": FEED_QUALITY_SQL,
    "path_buckets": PATH_BUCKETS_SQL,
    "stored_path_compaction": STORED_PATH_COMPACTION_SQL,
    "merge_late_pings": MERGE_LATE_PINGS_SQL,
    "completed_paths_merge": COMPLETED_PATHS_MERGE_SQL,
    "live_paths_at": LIVE_PATHS_AT_SQL,
    "feed_response_health": FEED_RESPONSE_HEALTH_SQL,
}
