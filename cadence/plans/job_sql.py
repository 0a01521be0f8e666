"""What each job in :mod:`cadence.plans.jobs` returns, stated as SQL and used to test it.

``<JOB>_SQL`` is one self-contained DuckDB query over views named after the raw tables
(``calendar``, ``trips``, ...) that returns exactly the rows of the job of the same name. The
text is written for clarity, not speed; the tests compare each job with it row for row.
"""

from __future__ import annotations

from cadence.plans.jobs import EXAMPLE_ROUTE_LIST


def _services_sql(day_type: str, status_match: str = "substring") -> str:
    if day_type == "weekday":
        if status_match == "substring":
            status = "(events_and_status IS NULL OR strpos(events_and_status, 'on') > 0)"
        else:
            status = ("(events_and_status IS NULL OR trim(events_and_status) = '' "
                      "OR regexp_matches(events_and_status, '(^|[^A-Za-z0-9])on([^A-Za-z0-9]|$)'))")
        cond = ("operating_days IS NOT NULL AND operating_days NOT IN ('smuwtfa', 'a', 's') AND "
                + status)
    else:
        code = {"saturday": "a", "sunday": "s", "holiday": "smuwtfa"}[day_type]
        cond = f"operating_days = '{code}'"
    return (f"SELECT DISTINCT feed_id, service_id FROM calendar "
            f"WHERE service_id IS NOT NULL AND {cond}")


DAY_FLAG_SERVICES_SQL = """
SELECT DISTINCT c.feed_id, c.service_id FROM calendar c
WHERE c.service_id IS NOT NULL
  AND (c.monday = 1 OR c.tuesday = 1 OR c.wednesday = 1 OR c.thursday = 1 OR c.friday = 1)
  AND c.feed_id IN (SELECT feed_id FROM calendar GROUP BY feed_id
                    HAVING count(operating_days) = 0)
"""

CLOCK_SECONDS = ("TRY_CAST(split_part({c}, ':', 1) AS BIGINT) * 3600 "
                 "+ TRY_CAST(split_part({c}, ':', 2) AS BIGINT) * 60 "
                 "+ TRY_CAST(split_part({c}, ':', 3) AS BIGINT)")
CLOCK_MATCH = "regexp_full_match({c}, '[0-9]+:[0-9]{{2}}:[0-9]{{2}}')"


def headway_ctes(services_sql: str, status_in_key: bool = True, cap_minutes=240) -> str:
    """CTEs ``chosen_services`` ... ``headways`` of the headway fact table (with gap_seconds).

    The text ends after the last CTE, so callers continue with ``, name AS (...)`` or SELECT.
    """
    if status_in_key:
        ctx = """
trip_context AS (
  SELECT DISTINCT t.feed_id, t.trip_id, r.route_short_name AS route_id, t.direction_id,
         coalesce(c.events_and_status, '') AS status
  FROM trips t
  JOIN routes r ON r.feed_id = t.feed_id AND r.route_id = t.route_id
  JOIN calendar c ON c.feed_id = t.feed_id AND c.service_id = t.service_id
  WHERE (t.feed_id, t.service_id) IN (SELECT (feed_id, service_id) FROM chosen_services)
),"""
    else:
        ctx = """
trip_context AS (
  SELECT DISTINCT t.feed_id, t.trip_id, r.route_short_name AS route_id, t.direction_id,
         CAST(NULL AS VARCHAR) AS status
  FROM trips t
  JOIN routes r ON r.feed_id = t.feed_id AND r.route_id = t.route_id
  WHERE (t.feed_id, t.service_id) IN (SELECT (feed_id, service_id) FROM chosen_services)
),"""
    cap = "" if cap_minutes is None else f"AND next_seconds - dep_seconds < {cap_minutes * 60}"
    return f"""
WITH chosen_services AS ({services_sql}),{ctx}
departures AS (
  SELECT DISTINCT x.feed_id, x.route_id, x.direction_id, s.stop_id, s.departure_time, x.status
  FROM stop_times s JOIN trip_context x ON x.feed_id = s.feed_id AND x.trip_id = s.trip_id
  WHERE x.route_id IS NOT NULL AND x.direction_id IS NOT NULL AND s.stop_id IS NOT NULL
    AND s.departure_time IS NOT NULL
),
parsed AS (
  SELECT *, {CLOCK_SECONDS.format(c='departure_time')} AS dep_seconds
  FROM departures WHERE {CLOCK_MATCH.format(c='departure_time')}
),
led AS (
  SELECT *, lead(dep_seconds) OVER (
    PARTITION BY feed_id, route_id, direction_id, stop_id
    ORDER BY dep_seconds, departure_time, status) AS next_seconds
  FROM parsed
),
headways AS (
  SELECT feed_id, route_id, direction_id, stop_id, status, departure_time,
         CAST(dep_seconds AS INTEGER) AS dep_seconds, CAST(next_seconds AS INTEGER) AS next_seconds,
         (next_seconds - dep_seconds) / 60.0::DOUBLE AS headway_min,
         next_seconds - dep_seconds AS gap_seconds
  FROM led WHERE next_seconds IS NOT NULL {cap}
)
"""


PARITY_PERIODS_CTE = """,
period_headways AS (
  SELECT 'EM' AS period, * FROM headways WHERE dep_seconds < 21600
  UNION ALL SELECT 'AM', * FROM headways WHERE dep_seconds > 21600 AND dep_seconds < 32400
  UNION ALL SELECT 'BASE', * FROM headways WHERE dep_seconds > 32400 AND dep_seconds < 50400
  UNION ALL SELECT 'PM', * FROM headways WHERE dep_seconds > 50400 AND dep_seconds < 64800
  UNION ALL SELECT 'NT', * FROM headways WHERE dep_seconds < 100800
)
"""

CORRECTED_PERIODS_CTE = """,
period_headways AS (
  SELECT CASE WHEN dep_seconds < 21600 THEN 'EM' WHEN dep_seconds < 32400 THEN 'AM'
              WHEN dep_seconds < 50400 THEN 'BASE' WHEN dep_seconds < 64800 THEN 'PM'
              ELSE 'NT' END AS period, *
  FROM headways
)
"""

ROUTE_STATS_SELECT = """
SELECT feed_id, period, route_id,
       CAST(round_even(median(gap_seconds) / 60.0::DOUBLE, 0) AS BIGINT) AS median_headway,
       CAST(round_even(sum(gap_seconds) / (60.0::DOUBLE * count(*)), 0) AS BIGINT)
         AS mean_headway,
       round_even(stddev_samp(gap_seconds) / 60.0::DOUBLE, 1) AS sd_headway,
       count(*) AS departures,
       count(DISTINCT stop_id) AS stop_count
FROM period_headways GROUP BY feed_id, period, route_id
"""

STOP_STATS_SELECT = """
SELECT feed_id, period, route_id, direction_id, stop_id, status,
       CAST(round_even(median(gap_seconds) / 60.0::DOUBLE, 0) AS BIGINT) AS median_headway,
       CAST(round_even(sum(gap_seconds) / (60.0::DOUBLE * count(*)), 0) AS BIGINT)
         AS mean_headway,
       count(*) AS departures
FROM period_headways GROUP BY feed_id, period, route_id, direction_id, stop_id, status
"""

WEEKDAY_HEADWAY_CTES = headway_ctes(_services_sql("weekday"))

SERVICE_DAY_TYPES_SQL = """
SELECT DISTINCT feed_id, service_id, day_type FROM (
  SELECT feed_id, service_id, 'weekday' AS day_type FROM calendar
  WHERE operating_days IS NOT NULL AND operating_days NOT IN ('smuwtfa', 'a', 's')
    AND (events_and_status IS NULL OR strpos(events_and_status, 'on') > 0)
  UNION ALL SELECT feed_id, service_id, 'saturday' FROM calendar WHERE operating_days = 'a'
  UNION ALL SELECT feed_id, service_id, 'sunday' FROM calendar WHERE operating_days = 's'
  UNION ALL SELECT feed_id, service_id, 'holiday' FROM calendar WHERE operating_days = 'smuwtfa'
)
"""

WEEKDAY_HEADWAYS_SQL = WEEKDAY_HEADWAY_CTES + """
SELECT feed_id, route_id, direction_id, stop_id, status, departure_time, dep_seconds,
       next_seconds, headway_min FROM headways
"""

WEEKDAY_PERIOD_HEADWAYS_SQL = WEEKDAY_HEADWAY_CTES + PARITY_PERIODS_CTE + """
SELECT feed_id, period, route_id, direction_id, stop_id, status, dep_seconds, headway_min
FROM period_headways
"""

WEEKDAY_STOP_STATS_SQL = WEEKDAY_HEADWAY_CTES + PARITY_PERIODS_CTE + STOP_STATS_SELECT

WEEKDAY_ROUTE_STATS_SQL = WEEKDAY_HEADWAY_CTES + PARITY_PERIODS_CTE + ROUTE_STATS_SELECT

UNCAPPED_ROUTE_STATS_SQL = (headway_ctes(_services_sql("weekday"), cap_minutes=None)
                            + PARITY_PERIODS_CTE + ROUTE_STATS_SELECT)

CORRECTED_ROUTE_STATS_SQL = (headway_ctes(_services_sql("weekday", "word"), status_in_key=False)
                             + CORRECTED_PERIODS_CTE + ROUTE_STATS_SELECT)

DAY_FLAG_ROUTE_STATS_SQL = (headway_ctes(DAY_FLAG_SERVICES_SQL, status_in_key=False)
                            + PARITY_PERIODS_CTE + ROUTE_STATS_SELECT)


def _route_report_sql(day_type: str) -> str:
    cols = []
    for measure, label in (("median_headway", "median_headway_min"),
                           ("mean_headway", "mean_headway_min"),
                           ("sd_headway", "sd_headway_min"),
                           ("departures", "departures"), ("stop_count", "stop_count")):
        for p in ("EM", "AM", "BASE", "PM", "NT"):
            cols.append(f"max(CASE WHEN period = '{p}' THEN {measure} END) "
                        f"AS {p.lower()}_{label}")
    return (headway_ctes(_services_sql(day_type)) + PARITY_PERIODS_CTE
            + ", route_stats AS (" + ROUTE_STATS_SELECT + ")\n"
            + "SELECT feed_id, row_number() OVER (PARTITION BY feed_id ORDER BY route_id) "
              "AS position, route_id AS route, * EXCLUDE (feed_id, route_id) FROM (\n"
            + "SELECT feed_id, route_id, " + ", ".join(cols)
            + " FROM route_stats GROUP BY feed_id, route_id)")


WEEKDAY_ROUTE_REPORT_SQL = _route_report_sql("weekday")
SATURDAY_ROUTE_REPORT_SQL = _route_report_sql("saturday")
SUNDAY_ROUTE_REPORT_SQL = _route_report_sql("sunday")
HOLIDAY_ROUTE_REPORT_SQL = _route_report_sql("holiday")


def _stop_report_sql(day_type: str, corrected: bool = False) -> str:
    if corrected:
        ctes = (headway_ctes(_services_sql(day_type, "word"), status_in_key=False)
                + CORRECTED_PERIODS_CTE)
    else:
        ctes = headway_ctes(_services_sql(day_type)) + PARITY_PERIODS_CTE
    sel = ["k.feed_id", "k.route_id AS route",
           "CASE WHEN k.direction_id = 0 THEN 'West' WHEN k.direction_id = 1 THEN 'East' END "
           "AS direction", "k.stop_id"]
    joins = []
    for p in ("EM", "AM", "BASE", "PM", "NT"):
        a = p.lower()
        joins.append(f"LEFT JOIN stop_stats {a} ON {a}.period = '{p}' AND {a}.feed_id = k.feed_id "
                     f"AND {a}.route_id = k.route_id AND {a}.direction_id = k.direction_id "
                     f"AND {a}.stop_id = k.stop_id")
    for measure, label in (("median_headway", "median_headway_min"),
                           ("mean_headway", "mean_headway_min"), ("departures", "departures")):
        for p in ("EM", "AM", "BASE", "PM", "NT"):
            sel.append(f"{p.lower()}.{measure} AS {p.lower()}_{label}")
    return (ctes + ", stop_stats AS (" + STOP_STATS_SELECT + "),\n"
            + "stop_keys AS (SELECT DISTINCT feed_id, route_id, direction_id, stop_id "
              "FROM stop_stats)\n"
            + "SELECT " + ", ".join(sel) + " FROM stop_keys k\n" + "\n".join(joins))


WEEKDAY_STOP_REPORT_SQL = _stop_report_sql("weekday")
SATURDAY_STOP_REPORT_SQL = _stop_report_sql("saturday")
SUNDAY_STOP_REPORT_SQL = _stop_report_sql("sunday")
HOLIDAY_STOP_REPORT_SQL = _stop_report_sql("holiday")
CORRECTED_STOP_REPORT_SQL = _stop_report_sql("weekday", corrected=True)


STOP_POINTS_SQL = """
SELECT feed_id, stop_id, stop_name,
       CASE WHEN stop_lon IS NOT NULL AND stop_lat IS NOT NULL
            THEN {'lon': stop_lon, 'lat': stop_lat} END AS point,
       coalesce(stop_lon IS NOT NULL AND stop_lat IS NOT NULL
                AND NOT (stop_lon = 0 AND stop_lat = 0)
                AND stop_lat BETWEEN -90 AND 90 AND stop_lon BETWEEN -180 AND 180, false) AS located
FROM stops
"""

_SHAPE_LINES_CTE = """
shape_points AS (
  SELECT DISTINCT feed_id, shape_id, shape_pt_sequence, shape_pt_lat, shape_pt_lon FROM shapes
  WHERE shape_pt_sequence IS NOT NULL AND shape_pt_lat IS NOT NULL AND shape_pt_lon IS NOT NULL
),
shape_lines AS (
  SELECT feed_id, shape_id,
         list({'lon': shape_pt_lon, 'lat': shape_pt_lat}
              ORDER BY shape_pt_sequence, shape_pt_lon, shape_pt_lat) AS points,
         count(*) AS n_points
  FROM shape_points GROUP BY feed_id, shape_id
)
"""

SHAPE_LINES_SQL = "WITH " + _SHAPE_LINES_CTE + "SELECT * FROM shape_lines"

_ROUTE_LINES_CTE = _SHAPE_LINES_CTE + """,
weekday_route_shapes AS (
  SELECT DISTINCT t.feed_id, r.route_short_name AS route_id, t.shape_id
  FROM trips t JOIN routes r ON r.feed_id = t.feed_id AND r.route_id = t.route_id
  WHERE t.shape_id IS NOT NULL AND r.route_short_name IS NOT NULL
    AND (t.feed_id, t.service_id) IN (SELECT (feed_id, service_id) FROM (""" + _services_sql(
    "weekday") + """))
),
route_lines AS (
  SELECT s.feed_id, s.route_id, list(s.shape_id ORDER BY s.shape_id) AS shape_ids,
         list(l.points ORDER BY s.shape_id) AS lines
  FROM weekday_route_shapes s JOIN shape_lines l ON l.feed_id = s.feed_id AND l.shape_id = s.shape_id
  GROUP BY s.feed_id, s.route_id
)
"""

ROUTE_LINES_SQL = "WITH " + _ROUTE_LINES_CTE + "SELECT * FROM route_lines"

_COLOR = """CASE WHEN max(mean_headway) OVER w = min(mean_headway) OVER w THEN 0.5
       ELSE (mean_headway - min(mean_headway) OVER w)::DOUBLE
            / (max(mean_headway) OVER w - min(mean_headway) OVER w) END"""

WEEKDAY_STOP_MAP_LAYER_SQL = (WEEKDAY_HEADWAY_CTES + PARITY_PERIODS_CTE
                              + ", stop_stats AS (" + STOP_STATS_SELECT + """),
layer AS (
  SELECT s.*, a.stop_name, a.stop_lon AS lon, a.stop_lat AS lat
  FROM stop_stats s
  LEFT JOIN stops a ON a.feed_id = s.feed_id AND a.stop_id = s.stop_id
  LEFT JOIN (SELECT feed_id, stop_id FROM stops) b ON b.feed_id = s.feed_id AND b.stop_id = s.stop_id
)
SELECT feed_id, period, route_id, direction_id, stop_id, status, stop_name, lon, lat,
       mean_headway, """ + _COLOR + """ AS color_position
FROM layer WINDOW w AS (PARTITION BY feed_id, period)
""")

WEEKDAY_ROUTE_MAP_LAYER_SQL = (WEEKDAY_HEADWAY_CTES + PARITY_PERIODS_CTE
                               + ", route_stats AS (" + ROUTE_STATS_SELECT + "), "
                               + _ROUTE_LINES_CTE + """,
layer AS (
  SELECT s.feed_id, s.period, s.route_id, l.lines AS geometry, s.mean_headway
  FROM route_stats s JOIN route_lines l ON l.feed_id = s.feed_id AND l.route_id = s.route_id
)
SELECT feed_id, period, route_id, geometry, mean_headway, """ + _COLOR + """ AS color_position
FROM layer WINDOW w AS (PARTITION BY feed_id, period)
""")

WRITE_MAP_LAYERS_SQL = (WEEKDAY_HEADWAY_CTES + PARITY_PERIODS_CTE
                        + ", stop_stats AS (" + STOP_STATS_SELECT + "), "
                        + "route_stats AS (" + ROUTE_STATS_SELECT + "), " + _ROUTE_LINES_CTE + """,
stop_rows AS (
  SELECT s.feed_id, s.period FROM stop_stats s
  LEFT JOIN stops a ON a.feed_id = s.feed_id AND a.stop_id = s.stop_id
  LEFT JOIN stops b ON b.feed_id = s.feed_id AND b.stop_id = s.stop_id
),
route_rows AS (
  SELECT s.feed_id, s.period FROM route_stats s
  JOIN route_lines l ON l.feed_id = s.feed_id AND l.route_id = s.route_id
)
SELECT feed_id, 'stops' AS kind, period, count(*) AS features FROM stop_rows GROUP BY ALL
UNION ALL
SELECT feed_id, 'routes' AS kind, period, count(*) AS features FROM route_rows GROUP BY ALL
""")


STRICT_CLOCK = ("({c} IS NOT NULL AND " + CLOCK_MATCH + " AND TRY_CAST(split_part({c}, ':', 2) AS INT) < 60"
                " AND TRY_CAST(split_part({c}, ':', 3) AS INT) < 60)")

QUARANTINE_STOP_TIMES_SQL = """
WITH copies AS (
  SELECT feed_id, trip_id, arrival_time, departure_time, stop_id, stop_sequence, count(*) AS n
  FROM stop_times GROUP BY ALL
),
judged AS (
  SELECT c.*,
    CASE WHEN NOT EXISTS (SELECT 1 FROM trips t WHERE t.feed_id = c.feed_id AND t.trip_id = c.trip_id)
           THEN 'unknown_trip'
         WHEN c.departure_time IS NULL THEN 'no_departure_time'
         WHEN NOT """ + STRICT_CLOCK.format(c="c.departure_time") + """ THEN 'bad_clock'
         WHEN NOT EXISTS (SELECT 1 FROM stops s WHERE s.feed_id = c.feed_id AND s.stop_id = c.stop_id)
           THEN 'unknown_stop'
    END AS reason
  FROM copies c
)
SELECT feed_id, trip_id, stop_id, stop_sequence, departure_time, coalesce(reason, 'duplicate') AS reason
FROM judged, range(CAST(CASE WHEN reason IS NULL THEN n - 1 ELSE n END AS BIGINT)) r
"""

FEED_REFERENCE_CHECK_SQL = """
SELECT * FROM (
  SELECT feed_id, 'trip_route' AS "check", count(*) AS rows FROM trips t
  WHERE NOT EXISTS (SELECT 1 FROM routes r WHERE r.feed_id = t.feed_id AND r.route_id = t.route_id)
  GROUP BY feed_id
  UNION ALL
  SELECT feed_id, 'trip_service', count(*) FROM trips t
  WHERE NOT EXISTS (SELECT 1 FROM calendar c WHERE c.feed_id = t.feed_id AND c.service_id = t.service_id)
    AND NOT EXISTS (SELECT 1 FROM calendar_dates d WHERE d.feed_id = t.feed_id AND d.service_id = t.service_id)
  GROUP BY feed_id
  UNION ALL
  SELECT feed_id, 'trip_shape', count(*) FROM trips t WHERE t.shape_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM shapes s WHERE s.feed_id = t.feed_id AND s.shape_id = t.shape_id)
  GROUP BY feed_id
  UNION ALL
  SELECT feed_id, 'event_trip', count(*) FROM stop_times e
  WHERE NOT EXISTS (SELECT 1 FROM trips t WHERE t.feed_id = e.feed_id AND t.trip_id = e.trip_id)
  GROUP BY feed_id
  UNION ALL
  SELECT feed_id, 'event_stop', count(*) FROM stop_times e
  WHERE NOT EXISTS (SELECT 1 FROM stops s WHERE s.feed_id = e.feed_id AND s.stop_id = e.stop_id)
  GROUP BY feed_id
) WHERE rows > 0
"""

ROUTE_NAME_COLLISIONS_SQL = """
SELECT feed_id, route_short_name, list_sort(list(DISTINCT route_id)) AS route_ids,
       count(DISTINCT route_id) AS n_route_ids
FROM routes WHERE route_short_name IS NOT NULL
GROUP BY feed_id, route_short_name HAVING count(DISTINCT route_id) >= 2
"""

_DATE_OK = "(regexp_full_match({c}, '[0-9]{{8}}') AND try_strptime({c}, '%Y%m%d') IS NOT NULL)"

CALENDAR_VALIDATION_SQL = """
WITH c AS (
  SELECT *, count(*) OVER (PARTITION BY feed_id, service_id) AS n_rows,
         CASE WHEN """ + _DATE_OK.format(c="start_date") + """ THEN strptime(start_date, '%Y%m%d') END AS s,
         CASE WHEN """ + _DATE_OK.format(c="end_date") + """ THEN strptime(end_date, '%Y%m%d') END AS e
  FROM calendar
),
p AS (
  SELECT feed_id, service_id, concat_ws(',',
    CASE WHEN operating_days IS NULL THEN 'no_day_code' END,
    CASE WHEN operating_days = '' OR strpos('smuwtfa', operating_days) = 0 THEN 'unknown_day_code' END,
    CASE WHEN s IS NULL THEN 'bad_start_date' END,
    CASE WHEN e IS NULL THEN 'bad_end_date' END,
    CASE WHEN e < s THEN 'end_before_start' END,
    CASE WHEN monday IS NULL OR tuesday IS NULL OR wednesday IS NULL OR thursday IS NULL
          OR friday IS NULL OR saturday IS NULL OR sunday IS NULL THEN 'flag_missing' END,
    CASE WHEN n_rows > 1 THEN 'duplicate_service' END) AS problems
  FROM c
)
SELECT * FROM p WHERE problems <> ''
"""

SHAPE_VALIDATION_SQL = """
WITH d AS (SELECT DISTINCT * FROM (SELECT feed_id, shape_id, shape_pt_sequence, shape_pt_lat,
                                          shape_pt_lon FROM shapes)),
seqs AS (SELECT feed_id, shape_id, shape_pt_sequence, count(*) AS n FROM d GROUP BY ALL)
SELECT s.feed_id, s.shape_id, count(*) AS points,
       count(*) FILTER (WHERE shape_pt_lat IS NULL OR shape_pt_lon IS NULL) AS null_coords,
       count(*) - (SELECT count(*) FROM d WHERE d.feed_id IS NOT DISTINCT FROM s.feed_id
                     AND d.shape_id IS NOT DISTINCT FROM s.shape_id) AS repeated_rows,
       (SELECT count(*) FROM seqs q WHERE q.feed_id IS NOT DISTINCT FROM s.feed_id
          AND q.shape_id IS NOT DISTINCT FROM s.shape_id AND q.shape_pt_sequence IS NOT NULL
          AND q.n >= 2) AS repeated_sequences
FROM shapes s GROUP BY s.feed_id, s.shape_id
"""

CLOCK_QUALITY_SQL = """
WITH x AS (
  SELECT feed_id, departure_time AS d, """ + STRICT_CLOCK.format(c="departure_time") + """ AS ok
  FROM stop_times
)
SELECT feed_id, count(*) AS events,
       count(*) FILTER (WHERE d IS NULL) AS untimed,
       count(*) FILTER (WHERE d IS NOT NULL AND NOT ok) AS unparseable,
       count(*) FILTER (WHERE ok AND TRY_CAST(split_part(d, ':', 1) AS BIGINT) >= 24) AS past_midnight,
       count(*) FILTER (WHERE ok AND """ + CLOCK_SECONDS.format(c="d") + """ >= 100800) AS past_28h,
       count(*) FILTER (WHERE ok AND length(split_part(d, ':', 1)) = 1) AS unpadded_hours
FROM x GROUP BY feed_id
"""

SERVICE_SPAN_SQL = WEEKDAY_HEADWAY_CTES + """
SELECT feed_id, route_id, direction_id, stop_id, CAST(min(dep_seconds) AS INTEGER) AS first_seconds,
       CAST(max(dep_seconds) AS INTEGER) AS last_seconds, count(DISTINCT dep_seconds) AS departures
FROM parsed GROUP BY ALL
"""

LONG_GAPS_SQL = headway_ctes(_services_sql("weekday"), cap_minutes=None) + """
SELECT feed_id, route_id, count(*) AS long_gaps, max(headway_min) AS longest_min
FROM headways WHERE gap_seconds >= 14400 GROUP BY ALL
"""

UNSERVED_STOPS_SQL = WEEKDAY_HEADWAY_CTES + """
SELECT DISTINCT s.feed_id, s.stop_id FROM stops s
WHERE (s.location_type IS NULL OR s.location_type = 0)
  AND NOT EXISTS (SELECT 1 FROM parsed p WHERE p.feed_id = s.feed_id AND p.stop_id = s.stop_id)
"""

TRIPS_PER_HOUR_SQL = WEEKDAY_HEADWAY_CTES + """,
timed AS (
  SELECT feed_id, trip_id, stop_sequence, """ + CLOCK_SECONDS.format(c="departure_time") + """ AS sec
  FROM stop_times WHERE """ + CLOCK_MATCH.format(c="departure_time") + """
),
starts AS (
  SELECT feed_id, trip_id, arg_min(sec, (coalesce(stop_sequence, 2147483648), sec)) AS start
  FROM timed GROUP BY ALL
)
SELECT x.feed_id, x.route_id, x.direction_id, CAST(floor(s.start / 3600) AS INTEGER) AS hour,
       count(DISTINCT x.trip_id) AS trips
FROM starts s JOIN trip_context x ON x.feed_id = s.feed_id AND x.trip_id = s.trip_id
WHERE x.route_id IS NOT NULL AND x.direction_id IS NOT NULL
GROUP BY ALL
"""

DUPLICATE_DEPARTURES_SQL = WEEKDAY_HEADWAY_CTES + """,
events AS (
  SELECT x.feed_id, x.route_id, x.direction_id, s.stop_id, s.departure_time, x.status
  FROM stop_times s JOIN trip_context x ON x.feed_id = s.feed_id AND x.trip_id = s.trip_id
  WHERE x.route_id IS NOT NULL AND x.direction_id IS NOT NULL AND s.stop_id IS NOT NULL
    AND s.departure_time IS NOT NULL
),
per_time AS (
  SELECT feed_id, route_id, direction_id, stop_id, departure_time, count(*) AS n,
         count(DISTINCT status) AS k
  FROM events GROUP BY ALL
),
zeros AS (SELECT feed_id, route_id, count(*) AS z FROM headways WHERE gap_seconds = 0 GROUP BY ALL)
SELECT p.feed_id, p.route_id, CAST(sum(n) AS BIGINT) AS events,
       CAST(sum(k) AS BIGINT) AS distinct_departures,
       CAST(coalesce(any_value(z.z), 0) AS BIGINT) AS zero_headways,
       count(*) FILTER (WHERE k >= 2) AS same_time_statuses
FROM per_time p LEFT JOIN zeros z ON z.feed_id = p.feed_id AND z.route_id = p.route_id
GROUP BY p.feed_id, p.route_id
"""

STOP_REPORT_MULTIPLICATION_SQL = (WEEKDAY_HEADWAY_CTES + PARITY_PERIODS_CTE
                                  + ", stop_stats AS (" + STOP_STATS_SELECT + "),\n" + """
per_period AS (SELECT feed_id, route_id, direction_id, stop_id, period, count(*) AS n
               FROM stop_stats GROUP BY ALL)
SELECT s.feed_id, s.route_id, s.direction_id, s.stop_id, count(DISTINCT s.status) AS statuses,
       (SELECT CAST(product(n) AS BIGINT) FROM per_period p WHERE p.feed_id = s.feed_id
          AND p.route_id = s.route_id AND p.direction_id = s.direction_id
          AND p.stop_id = s.stop_id) AS report_rows
FROM stop_stats s GROUP BY s.feed_id, s.route_id, s.direction_id, s.stop_id
""")

_WEEKDAY_ROUTE_STATS_CTES = (WEEKDAY_HEADWAY_CTES + PARITY_PERIODS_CTE + ", route_stats AS ("
                             + ROUTE_STATS_SELECT + ")")

HEADWAY_HISTOGRAM_SQL = WEEKDAY_HEADWAY_CTES + PARITY_PERIODS_CTE + """
SELECT feed_id, period, CAST(floor(gap_seconds / 60) AS INTEGER) AS bin_minute, count(*) AS headways
FROM period_headways GROUP BY ALL
"""

DIRECTION_BALANCE_SQL = WEEKDAY_HEADWAY_CTES + PARITY_PERIODS_CTE + """
SELECT feed_id, period, route_id,
       count(*) FILTER (WHERE direction_id = 0) AS dir0_headways,
       count(*) FILTER (WHERE direction_id = 1) AS dir1_headways,
       CAST(round_even(median(gap_seconds) FILTER (WHERE direction_id = 0) / 60.0::DOUBLE, 0) AS BIGINT)
         AS dir0_median,
       CAST(round_even(median(gap_seconds) FILTER (WHERE direction_id = 1) / 60.0::DOUBLE, 0) AS BIGINT)
         AS dir1_median
FROM period_headways WHERE direction_id IN (0, 1) GROUP BY ALL
"""

FEED_PERIOD_SUMMARY_SQL = _WEEKDAY_ROUTE_STATS_CTES + """,
counts AS (SELECT feed_id, period, count(DISTINCT route_id) AS routes,
                  count(DISTINCT stop_id) AS stops, count(*) AS headways
           FROM period_headways GROUP BY ALL),
meds AS (SELECT feed_id, period, median(median_headway)::DOUBLE AS m FROM route_stats GROUP BY ALL)
SELECT c.feed_id, c.period, routes, stops, headways, m AS median_of_route_medians
FROM counts c LEFT JOIN meds USING (feed_id, period)
"""

FREQUENT_ROUTES_SQL = _WEEKDAY_ROUTE_STATS_CTES + """
SELECT feed_id, route_id, max(median_headway) AS worst_median
FROM route_stats WHERE period IN ('AM', 'BASE', 'PM')
GROUP BY ALL
HAVING count(DISTINCT period) FILTER (WHERE median_headway <= 15) = 3
"""

ROUTES_WITHOUT_GEOMETRY_SQL = (_WEEKDAY_ROUTE_STATS_CTES + ", " + _ROUTE_LINES_CTE + """
SELECT feed_id, route_id, count(DISTINCT period) AS periods FROM route_stats s
WHERE NOT EXISTS (SELECT 1 FROM route_lines l WHERE l.feed_id = s.feed_id AND l.route_id = s.route_id)
GROUP BY ALL
""")

SERVED_STOPS_WITHOUT_LOCATION_SQL = (WEEKDAY_HEADWAY_CTES + PARITY_PERIODS_CTE
                                     + ", stop_stats AS (" + STOP_STATS_SELECT + "),\n" + """
served AS (SELECT feed_id, stop_id, count(*) AS stat_rows FROM stop_stats GROUP BY ALL),
listing AS (
  SELECT feed_id, stop_id, bool_or(coalesce(stop_lon IS NOT NULL AND stop_lat IS NOT NULL
                AND NOT (stop_lon = 0 AND stop_lat = 0)
                AND stop_lat BETWEEN -90 AND 90 AND stop_lon BETWEEN -180 AND 180, false)) AS located
  FROM stops GROUP BY ALL
)
SELECT s.feed_id, s.stop_id, CASE WHEN l.located IS NULL THEN 'missing' ELSE 'unlocated' END AS problem,
       s.stat_rows
FROM served s LEFT JOIN listing l USING (feed_id, stop_id)
WHERE l.located IS NULL OR NOT l.located
""")

_CURRENT_CTE = """
per_feed AS (
  SELECT agency_slug, feed_id, max(feed_version) AS feed_version, max(published_at) AS published_at,
         count(*) AS deliveries, min(received_at) AS first_received_at
  FROM feed_arrivals GROUP BY agency_slug, feed_id
),
current_versions AS (
  SELECT agency_slug, feed_id, feed_version, published_at, first_received_at, deliveries FROM (
    SELECT *, row_number() OVER (PARTITION BY agency_slug ORDER BY feed_version DESC NULLS LAST,
                                 published_at DESC NULLS LAST, feed_id DESC) AS rk
    FROM per_feed) WHERE rk = 1
)
"""

CURRENT_FEED_VERSIONS_SQL = "WITH " + _CURRENT_CTE + "SELECT * FROM current_versions"

DISTINCT_FEED_ARCHIVES_SQL = """
SELECT feed_id, archive_sha256, count(*) AS deliveries, min(received_at) AS first_received_at,
       max(received_at) AS last_received_at,
       arg_min(archive_bytes, (received_at, delivery_id)) AS archive_bytes
FROM feed_arrivals GROUP BY feed_id, archive_sha256
"""

LATE_FEED_DELIVERIES_SQL = """
SELECT delivery_id, feed_id, agency_slug, published_at, received_at,
       CAST(floor((epoch_us(received_at) - epoch_us(published_at)) / 1000000) AS BIGINT) AS delay_seconds
FROM feed_arrivals
WHERE published_at IS NULL OR epoch_us(received_at) - epoch_us(published_at) > 86400000000::BIGINT
"""

_SPAN_CTE = """
span AS (
  SELECT feed_id, min(lo) AS first_service_date, max(hi) AS last_service_date FROM (
    SELECT feed_id,
           CASE WHEN """ + _DATE_OK.format(c="start_date") + """ THEN strptime(start_date, '%Y%m%d')::DATE END AS lo,
           CASE WHEN """ + _DATE_OK.format(c="end_date") + """ THEN strptime(end_date, '%Y%m%d')::DATE END AS hi
    FROM calendar
    UNION ALL
    SELECT feed_id, CASE WHEN """ + _DATE_OK.format(c="date") + """ THEN strptime(date, '%Y%m%d')::DATE END,
           CASE WHEN """ + _DATE_OK.format(c="date") + """ THEN strptime(date, '%Y%m%d')::DATE END
    FROM calendar_dates) GROUP BY feed_id
)
"""

FEED_SUMMARY_SQL = "WITH " + _SPAN_CTE + """,
feeds AS (
  SELECT feed_id FROM agency UNION SELECT feed_id FROM routes UNION SELECT feed_id FROM trips
  UNION SELECT feed_id FROM stops UNION SELECT feed_id FROM stop_times
  UNION SELECT feed_id FROM calendar UNION SELECT feed_id FROM calendar_dates
)
SELECT f.feed_id,
  coalesce((SELECT count(DISTINCT agency_id) FROM agency a WHERE a.feed_id = f.feed_id), 0) AS agencies,
  coalesce((SELECT count(DISTINCT route_id) FROM routes a WHERE a.feed_id = f.feed_id), 0) AS routes,
  coalesce((SELECT count(DISTINCT trip_id) FROM trips a WHERE a.feed_id = f.feed_id), 0) AS trips,
  coalesce((SELECT count(DISTINCT stop_id) FROM stops a WHERE a.feed_id = f.feed_id), 0) AS stops,
  coalesce((SELECT count(DISTINCT service_id) FROM (SELECT feed_id, service_id FROM calendar
            UNION ALL SELECT feed_id, service_id FROM calendar_dates) a WHERE a.feed_id = f.feed_id), 0)
    AS services,
  coalesce((SELECT count(*) FROM stop_times a WHERE a.feed_id = f.feed_id), 0) AS stop_events,
  s.first_service_date, s.last_service_date
FROM feeds f LEFT JOIN span s USING (feed_id)
"""

AGENCY_FEED_TIMELINE_SQL = "WITH " + _CURRENT_CTE + ", " + _SPAN_CTE + """
SELECT p.agency_slug, p.feed_id, p.feed_version,
       row_number() OVER (PARTITION BY p.agency_slug ORDER BY p.feed_version DESC NULLS LAST,
                          p.feed_id DESC) AS version_rank,
       s.first_service_date, s.last_service_date,
       EXISTS (SELECT 1 FROM current_versions c WHERE c.feed_id = p.feed_id
               AND c.agency_slug = p.agency_slug) AS is_current
FROM per_feed p LEFT JOIN span s USING (feed_id)
"""

ROUTE_HEADWAY_CHANGE_SQL = _WEEKDAY_ROUTE_STATS_CTES + """,
versions AS (SELECT agency_slug, feed_id, max(feed_version) AS feed_version FROM feed_arrivals
             GROUP BY agency_slug, feed_id),
pairs AS (
  SELECT * FROM (SELECT agency_slug, feed_id, lag(feed_id) OVER (PARTITION BY agency_slug
                   ORDER BY feed_version, feed_id) AS previous_feed_id FROM versions)
  WHERE previous_feed_id IS NOT NULL
),
new AS (SELECT p.*, s.period, s.route_id, s.median_headway AS new_median, s.departures AS new_departures
        FROM pairs p JOIN route_stats s ON s.feed_id = p.feed_id),
old AS (SELECT p.*, s.period, s.route_id, s.median_headway AS old_median, s.departures AS old_departures
        FROM pairs p JOIN route_stats s ON s.feed_id = p.previous_feed_id)
SELECT coalesce(n.agency_slug, o.agency_slug) AS agency_slug, coalesce(n.feed_id, o.feed_id) AS feed_id,
       coalesce(n.previous_feed_id, o.previous_feed_id) AS previous_feed_id,
       coalesce(n.period, o.period) AS period, coalesce(n.route_id, o.route_id) AS route_id,
       old_median, new_median, new_median - old_median AS median_change, old_departures, new_departures
FROM new n FULL JOIN old o ON n.feed_id = o.feed_id AND n.period = o.period AND n.route_id = o.route_id
"""

CURRENT_ROUTE_REPORT_SQL = ("WITH " + _CURRENT_CTE + ", report AS ("
                            + WEEKDAY_ROUTE_REPORT_SQL + ")\n"
                            "SELECT c.agency_slug, r.* FROM report r JOIN current_versions c "
                            "USING (feed_id)")

HOT_FEED_ROUTE_STATS_SQL = _WEEKDAY_ROUTE_STATS_CTES + """,
hot AS (SELECT feed_id FROM stop_times GROUP BY feed_id ORDER BY count(*) DESC, feed_id LIMIT 1)
SELECT * FROM route_stats WHERE feed_id IN (SELECT feed_id FROM hot)
"""

DAY_TYPE_ROUTE_STATS_SQL = " UNION ALL ".join(
    "SELECT feed_id, '" + dt + "' AS day_type, * EXCLUDE (feed_id) FROM ("
    + headway_ctes(_services_sql(dt)) + PARITY_PERIODS_CTE + ROUTE_STATS_SELECT + ")"
    for dt in ("weekday", "saturday", "sunday", "holiday"))

DAY_TYPE_STOP_STATS_SQL = " UNION ALL ".join(
    "SELECT feed_id, '" + dt + "' AS day_type, * EXCLUDE (feed_id) FROM ("
    + headway_ctes(_services_sql(dt)) + PARITY_PERIODS_CTE + STOP_STATS_SELECT + ")"
    for dt in ("weekday", "saturday", "sunday", "holiday"))

STREAMED_ROUTE_STATS_SQL = WEEKDAY_ROUTE_STATS_SQL

REFRESH_REPORTS_FOR_NEW_FEEDS_SQL = (_WEEKDAY_ROUTE_STATS_CTES + ", " + _CURRENT_CTE
                                     + "SELECT * FROM route_stats WHERE feed_id IN "
                                       "(SELECT feed_id FROM current_versions)")

_COUNT_CHECKS = {
    "agency": "TRUE",
    "calendar": "service_id IS NOT NULL AND (start_date IS NULL OR " + _DATE_OK.format(c="start_date")
                + ") AND (end_date IS NULL OR " + _DATE_OK.format(c="end_date") + ")",
    "calendar_dates": "service_id IS NOT NULL AND date IS NOT NULL AND exception_type IN (1, 2) AND "
                      + _DATE_OK.format(c="date"),
    "routes": "route_id IS NOT NULL",
    "trips": "trip_id IS NOT NULL AND route_id IS NOT NULL AND service_id IS NOT NULL",
    "stop_times": "trip_id IS NOT NULL AND stop_id IS NOT NULL AND stop_sequence IS NOT NULL AND "
                  "(arrival_time IS NULL OR " + STRICT_CLOCK.format(c="arrival_time") + ") AND "
                  "(departure_time IS NULL OR " + STRICT_CLOCK.format(c="departure_time") + ")",
    "stops": "stop_id IS NOT NULL",
    "shapes": "shape_id IS NOT NULL AND shape_pt_sequence IS NOT NULL AND shape_pt_lat IS NOT NULL "
              "AND shape_pt_lon IS NOT NULL",
}

INGEST_FEED_TABLES_SQL = " UNION ALL ".join(
    f"SELECT feed_id, '{t}' AS table_name, count(*) AS rows_read, "
    f"count(*) FILTER (WHERE coalesce({cond}, false)) AS rows_kept, "
    f"count(*) FILTER (WHERE NOT coalesce({cond}, false)) AS rows_quarantined "
    f"FROM {t} GROUP BY feed_id" for t, cond in _COUNT_CHECKS.items())

RESUME_INGEST_AFTER_STOP_SQL = ("SELECT * FROM (" + INGEST_FEED_TABLES_SQL + ") WHERE feed_id IN "
                                "(SELECT feed_id FROM feed_arrivals)")

_LOCATED = ("stop_lon IS NOT NULL AND stop_lat IS NOT NULL AND NOT (stop_lon = 0 AND stop_lat = 0) "
            "AND stop_lat BETWEEN -90 AND 90 AND stop_lon BETWEEN -180 AND 180")

SEGMENT_HEADWAYS_SQL = """
WITH chosen_services AS (""" + _services_sql("weekday") + """),
trip_context AS (
  SELECT DISTINCT t.feed_id, t.trip_id, r.route_short_name AS route_id, t.direction_id,
         CAST(NULL AS VARCHAR) AS status
  FROM trips t
  JOIN routes r ON r.feed_id = t.feed_id AND r.route_id = t.route_id
  WHERE (t.feed_id, t.service_id) IN (SELECT (feed_id, service_id) FROM chosen_services)
    AND t.trip_id IS NOT NULL AND t.direction_id IS NOT NULL AND r.route_short_name IS NOT NULL
),
events AS (
  SELECT s.feed_id, s.trip_id, s.stop_sequence, s.stop_id, s.departure_time,
         x.route_id, x.direction_id, x.status
  FROM stop_times s JOIN trip_context x ON x.feed_id = s.feed_id AND x.trip_id = s.trip_id
  WHERE s.stop_id IS NOT NULL AND s.stop_sequence IS NOT NULL
),
paired AS (
  SELECT *, lead(stop_id) OVER (
    PARTITION BY feed_id, trip_id, route_id, direction_id, status
    ORDER BY stop_sequence NULLS FIRST, stop_id NULLS FIRST, departure_time NULLS FIRST)
    AS to_stop_id
  FROM events
),
departures AS (
  SELECT DISTINCT feed_id, route_id, direction_id, stop_id AS from_stop_id, to_stop_id,
         departure_time, status,
         """ + CLOCK_SECONDS.format(c="departure_time") + """ AS dep_seconds
  FROM paired
  WHERE to_stop_id IS NOT NULL AND to_stop_id <> stop_id AND departure_time IS NOT NULL
    AND """ + CLOCK_MATCH.format(c="departure_time") + """
),
led AS (
  SELECT *, lead(dep_seconds) OVER (
    PARTITION BY feed_id, route_id, direction_id, from_stop_id, to_stop_id
    ORDER BY dep_seconds, departure_time) AS next_seconds
  FROM departures
),
headways AS (
  SELECT *, next_seconds - dep_seconds AS gap_seconds FROM led
  WHERE next_seconds IS NOT NULL AND next_seconds - dep_seconds < 14400
),
period_headways AS (
  SELECT 'EM' AS period, * FROM headways WHERE dep_seconds < 21600
  UNION ALL SELECT 'AM', * FROM headways WHERE dep_seconds > 21600 AND dep_seconds < 32400
  UNION ALL SELECT 'BASE', * FROM headways WHERE dep_seconds > 32400 AND dep_seconds < 50400
  UNION ALL SELECT 'PM', * FROM headways WHERE dep_seconds > 50400 AND dep_seconds < 64800
  UNION ALL SELECT 'NT', * FROM headways WHERE dep_seconds < 100800
),
seg_stats AS (
  SELECT feed_id, period, route_id, direction_id, from_stop_id, to_stop_id,
         CAST(round_even(median(gap_seconds) / 60.0::DOUBLE, 0) AS BIGINT) AS median_headway,
         CAST(round_even(sum(gap_seconds) / (60.0::DOUBLE * count(*)), 0) AS BIGINT)
           AS mean_headway,
         count(*) AS departures
  FROM period_headways GROUP BY ALL
),
located AS (
  SELECT feed_id, stop_id, min({'lon': stop_lon, 'lat': stop_lat}) AS point
  FROM stops WHERE stop_id IS NOT NULL AND """ + _LOCATED + """
  GROUP BY feed_id, stop_id
),
layer AS (
  SELECT s.*, CASE WHEN a.point IS NOT NULL AND b.point IS NOT NULL
                   THEN [a.point, b.point] END AS geometry
  FROM seg_stats s
  LEFT JOIN located a ON a.feed_id = s.feed_id AND a.stop_id = s.from_stop_id
  LEFT JOIN located b ON b.feed_id = s.feed_id AND b.stop_id = s.to_stop_id
)
SELECT feed_id, period, route_id, direction_id, from_stop_id, to_stop_id, median_headway,
       mean_headway, departures, geometry, """ + _COLOR + """ AS color_position
FROM layer WINDOW w AS (PARTITION BY feed_id, period)
"""

_SERVICE_DATES_CTES = """
cal AS (
  SELECT feed_id, service_id, monday, tuesday, wednesday, thursday, friday, saturday, sunday,
         CASE WHEN """ + _DATE_OK.format(c="start_date") + """ THEN strptime(start_date, '%Y%m%d')::DATE END AS s,
         CASE WHEN """ + _DATE_OK.format(c="end_date") + """ THEN strptime(end_date, '%Y%m%d')::DATE END AS e
  FROM calendar WHERE service_id IS NOT NULL
),
cal_days AS (
  SELECT c.*, g.d::DATE AS service_date
  FROM cal c, generate_series(c.s::TIMESTAMP, c.e::TIMESTAMP, INTERVAL 1 DAY) AS g(d)
  WHERE c.s IS NOT NULL AND c.e IS NOT NULL AND c.e >= c.s
),
flagged AS (
  SELECT feed_id, service_id, service_date FROM cal_days
  WHERE CASE dayofweek(service_date) WHEN 0 THEN sunday WHEN 1 THEN monday WHEN 2 THEN tuesday
             WHEN 3 THEN wednesday WHEN 4 THEN thursday WHEN 5 THEN friday
             ELSE saturday END = 1
),
exc AS (
  SELECT feed_id, service_id, exception_type,
         CASE WHEN """ + _DATE_OK.format(c="date") + """ THEN strptime(date, '%Y%m%d')::DATE END AS service_date
  FROM calendar_dates WHERE service_id IS NOT NULL
),
service_dates AS (
  (SELECT * FROM flagged
   UNION
   SELECT feed_id, service_id, service_date FROM exc
   WHERE exception_type = 1 AND service_date IS NOT NULL)
  EXCEPT
  SELECT feed_id, service_id, service_date FROM exc
  WHERE exception_type = 2 AND service_date IS NOT NULL
)
"""

ROUTE_HEADWAYS_BY_DATE_SQL = "WITH " + _SERVICE_DATES_CTES + """,
departures AS (
  SELECT DISTINCT d.feed_id, d.service_date, r.route_short_name AS route_id, t.direction_id, s.stop_id,
         s.departure_time, """ + CLOCK_SECONDS.format(c="s.departure_time") + """ AS dep_seconds
  FROM service_dates d
  JOIN trips t ON t.feed_id = d.feed_id AND t.service_id = d.service_id
  JOIN routes r ON r.feed_id = t.feed_id AND r.route_id = t.route_id
  JOIN stop_times s ON s.feed_id = t.feed_id AND s.trip_id = t.trip_id
  WHERE r.route_short_name IS NOT NULL AND t.direction_id IS NOT NULL AND s.stop_id IS NOT NULL
    AND """ + CLOCK_MATCH.format(c="s.departure_time") + """
),
led AS (
  SELECT *, lead(dep_seconds) OVER (
    PARTITION BY feed_id, service_date, route_id, direction_id, stop_id
    ORDER BY dep_seconds, departure_time) - dep_seconds AS gap_seconds
  FROM departures
),
headways AS (SELECT * FROM led WHERE gap_seconds < 14400)
""" + PARITY_PERIODS_CTE + ROUTE_STATS_SELECT.replace("feed_id, period", "feed_id, service_date, period")

ACTIVE_SERVICES_BY_DATE_SQL = "WITH " + _SERVICE_DATES_CTES + """,
per_date AS (
  SELECT feed_id, service_date, count(*) AS services FROM service_dates GROUP BY ALL
),
per_date_trips AS (
  SELECT d.feed_id, d.service_date, count(DISTINCT t.trip_id) AS trips
  FROM service_dates d JOIN trips t ON t.feed_id = d.feed_id AND t.service_id = d.service_id
  WHERE t.trip_id IS NOT NULL GROUP BY ALL
)
SELECT p.feed_id, p.service_date, p.services, coalesce(t.trips, 0) AS trips
FROM per_date p LEFT JOIN per_date_trips t
  ON t.feed_id = p.feed_id AND t.service_date = p.service_date
"""

# The pattern id's text is the job's own choice, so this states everything else about each
# service, plus the sorted date set its pattern id must stand for.
SERVICE_DATE_SETS_SQL = "WITH " + _SERVICE_DATES_CTES + """
SELECT feed_id, service_id, count(*) AS n_dates, min(service_date) AS first_date,
       max(service_date) AS last_date, list(service_date ORDER BY service_date) AS dates
FROM service_dates GROUP BY feed_id, service_id
"""


def route_list_coverage_sql(route_list) -> str:
    """What route_list_coverage returns for ``route_list`` (names quoted as SQL text)."""
    names = list(dict.fromkeys(route_list))
    values = ", ".join("('" + n.replace("'", "''") + f"', {i + 1})" for i, n in enumerate(names))
    return (_WEEKDAY_ROUTE_STATS_CTES + f""",
listed(route_name, position) AS (VALUES {values}),
found AS (SELECT DISTINCT feed_id, route_id AS route_name FROM route_stats),
feeds AS (SELECT feed_id FROM calendar UNION SELECT feed_id FROM trips UNION SELECT feed_id FROM routes
          UNION SELECT feed_id FROM stop_times)
SELECT f.feed_id, l.route_name, 'listed_without_data' AS finding, l.position::BIGINT AS position
FROM feeds f CROSS JOIN listed l
WHERE NOT EXISTS (SELECT 1 FROM found r WHERE r.feed_id = f.feed_id
                  AND r.route_name = l.route_name)
UNION ALL
SELECT r.feed_id, r.route_name, 'unlisted', CAST(NULL AS BIGINT)
FROM found r WHERE r.route_name NOT IN (SELECT route_name FROM listed)
""")


ROUTE_LIST_COVERAGE_SQL = route_list_coverage_sql(EXAMPLE_ROUTE_LIST)

HEADWAY_REGULARITY_SQL = WEEKDAY_HEADWAY_CTES + PARITY_PERIODS_CTE + """,
medians AS (
  SELECT feed_id, period, route_id, median(gap_seconds) AS m FROM period_headways GROUP BY ALL
),
sums AS (
  SELECT p.feed_id, p.period, p.route_id, count(*) AS headways,
         sum(gap_seconds::HUGEINT) AS s1, sum(gap_seconds::HUGEINT * gap_seconds) AS s2,
         count(*) FILTER (WHERE gap_seconds > 2 * m) AS long_gaps
  FROM period_headways p JOIN medians USING (feed_id, period, route_id)
  GROUP BY ALL
)
SELECT feed_id, period, route_id, headways,
       CASE WHEN headways > 1 AND s1 > 0 THEN round_even(
         sqrt(((headways * s2 - s1 * s1) / (headways * (headways - 1)))::DOUBLE)
         / (s1::DOUBLE / headways), 4) END AS cv,
       long_gaps::DOUBLE / headways AS long_gap_share
FROM sums
"""

STOP_HEADWAY_CHANGE_SQL = (headway_ctes(_services_sql("weekday", "word"), status_in_key=False)
                           + CORRECTED_PERIODS_CTE + ", stop_stats AS (" + STOP_STATS_SELECT + """),
versions AS (SELECT agency_slug, feed_id, max(feed_version) AS feed_version FROM feed_arrivals
             GROUP BY agency_slug, feed_id),
pairs AS (
  SELECT * FROM (SELECT agency_slug, feed_id, lag(feed_id) OVER (PARTITION BY agency_slug
                   ORDER BY feed_version, feed_id) AS previous_feed_id FROM versions)
  WHERE previous_feed_id IS NOT NULL
),
new AS (SELECT p.*, s.period, s.route_id, s.direction_id, s.stop_id,
               s.median_headway AS new_median, s.departures AS new_departures
        FROM pairs p JOIN stop_stats s ON s.feed_id = p.feed_id),
old AS (SELECT p.*, s.period, s.route_id, s.direction_id, s.stop_id,
               s.median_headway AS old_median, s.departures AS old_departures
        FROM pairs p JOIN stop_stats s ON s.feed_id = p.previous_feed_id)
SELECT coalesce(n.agency_slug, o.agency_slug) AS agency_slug,
       coalesce(n.feed_id, o.feed_id) AS feed_id,
       coalesce(n.previous_feed_id, o.previous_feed_id) AS previous_feed_id,
       coalesce(n.period, o.period) AS period, coalesce(n.route_id, o.route_id) AS route_id,
       coalesce(n.direction_id, o.direction_id) AS direction_id,
       coalesce(n.stop_id, o.stop_id) AS stop_id,
       old_median, new_median, new_median - old_median AS median_change,
       old_departures, new_departures
FROM new n FULL JOIN old o
  ON n.agency_slug = o.agency_slug AND n.feed_id = o.feed_id
 AND n.previous_feed_id = o.previous_feed_id AND n.period = o.period
 AND n.route_id = o.route_id AND n.direction_id = o.direction_id AND n.stop_id = o.stop_id
""")

# Every departure of every date, as riders could list them one by one.
OVERNIGHT_WAITS_SQL = "WITH " + _SERVICE_DATES_CTES + """,
moments AS (
  SELECT DISTINCT t.feed_id, r.route_short_name AS route_id, t.direction_id, s.stop_id, d.service_date,
         datediff('day', DATE '1970-01-01', d.service_date) * 86400 + """ + CLOCK_SECONDS.format(c="s.departure_time") + """ AS moment
  FROM stop_times s JOIN trips t ON t.feed_id = s.feed_id AND t.trip_id = s.trip_id
  JOIN routes r ON r.feed_id = t.feed_id AND r.route_id = t.route_id
  JOIN service_dates d ON d.feed_id = t.feed_id AND d.service_id = t.service_id
  WHERE r.route_short_name IS NOT NULL AND t.direction_id IS NOT NULL AND s.stop_id IS NOT NULL
    AND """ + CLOCK_MATCH.format(c="s.departure_time") + """
),
lasts AS (SELECT feed_id, route_id, direction_id, stop_id, service_date, max(moment) AS moment FROM moments GROUP BY ALL),
led AS (
  SELECT feed_id, route_id, direction_id, stop_id, moment, lead(moment) OVER (
    PARTITION BY feed_id, route_id, direction_id, stop_id ORDER BY moment) AS following
  FROM (SELECT DISTINCT feed_id, route_id, direction_id, stop_id, moment FROM moments)
)
SELECT feed_id, route_id, direction_id, stop_id, count(*) AS waits,
       median((following - moment) / 60.0) AS median_wait_min, max((following - moment) / 60.0) AS longest_wait_min
FROM lasts JOIN led USING (feed_id, route_id, direction_id, stop_id, moment)
WHERE following IS NOT NULL GROUP BY ALL
"""

_STRICT_SECONDS = "CASE WHEN " + STRICT_CLOCK + " THEN " + CLOCK_SECONDS + " END"

FILL_UNTIMED_STOPS_SQL = """
WITH clocks AS (
  SELECT feed_id, trip_id, stop_id, stop_sequence, """ + _STRICT_SECONDS.format(c="arrival_time") + """ AS a,
         """ + _STRICT_SECONDS.format(c="departure_time") + """ AS d FROM stop_times
),
given AS (SELECT feed_id, trip_id, stop_id, stop_sequence, coalesce(a, d) AS a, coalesce(d, a) AS d FROM clocks),
places AS (
  SELECT feed_id, trip_id, stop_sequence, min(a) AS a, max(d) AS d,
         row_number() OVER (PARTITION BY feed_id, trip_id ORDER BY stop_sequence) AS place
  FROM given WHERE trip_id IS NOT NULL AND stop_sequence IS NOT NULL GROUP BY feed_id, trip_id, stop_sequence
),
ends AS (
  SELECT p.feed_id, p.trip_id, p.stop_sequence, p.place, max(b.place) AS lo, min(n.place) AS hi
  FROM places p JOIN places b ON b.feed_id = p.feed_id AND b.trip_id = p.trip_id AND b.place < p.place AND b.d IS NOT NULL
  JOIN places n ON n.feed_id = p.feed_id AND n.trip_id = p.trip_id AND n.place > p.place AND n.a IS NOT NULL
  GROUP BY ALL
),
filled AS (
  SELECT e.feed_id, e.trip_id, e.stop_sequence,
         CAST(b.d + floor(((n.a - b.d) * (e.place - e.lo))::DOUBLE / (e.hi - e.lo)) AS INTEGER) AS t
  FROM ends e JOIN places b ON b.feed_id = e.feed_id AND b.trip_id = e.trip_id AND b.place = e.lo
  JOIN places n ON n.feed_id = e.feed_id AND n.trip_id = e.trip_id AND n.place = e.hi
)
SELECT g.feed_id, g.trip_id, g.stop_id, g.stop_sequence, coalesce(g.a, f.t)::INTEGER AS arrival_seconds,
       coalesce(g.d, f.t)::INTEGER AS departure_seconds, g.a IS NULL AND f.t IS NOT NULL AS filled
FROM given g LEFT JOIN filled f ON f.feed_id = g.feed_id AND f.trip_id = g.trip_id AND f.stop_sequence = g.stop_sequence
"""

_PAIRS_CTE = """
pairs AS (
  SELECT * FROM (SELECT agency_slug, feed_id, lag(feed_id) OVER (PARTITION BY agency_slug ORDER BY feed_version, feed_id)
                   AS previous_feed_id
                 FROM (SELECT agency_slug, feed_id, max(feed_version) AS feed_version FROM feed_arrivals GROUP BY ALL))
  WHERE previous_feed_id IS NOT NULL
)"""


def _row_sets_sql(table: str, key: str) -> str:
    """Each id's distinct rows of a table as one sorted list."""
    row = "json_merge_patch(to_json(t), '{\"feed_id\": null}')::VARCHAR"
    return (f"SELECT feed_id, '{table}' AS table_name, id, list(DISTINCT row ORDER BY row) AS rows "
            f"FROM (SELECT feed_id, {key} AS id, {row} AS row FROM {table} t) GROUP BY ALL")


MATCH_RENAMED_SERVICES_SQL = "WITH " + _SERVICE_DATES_CTES + ", " + _SPAN_CTE + ", " + _PAIRS_CTE + """,
spans AS (
  SELECT p.*, greatest(a.first_service_date, b.first_service_date) AS lo, least(a.last_service_date, b.last_service_date) AS hi
  FROM pairs p JOIN span a ON a.feed_id = p.feed_id JOIN span b ON b.feed_id = p.previous_feed_id
  WHERE a.first_service_date IS NOT NULL AND b.first_service_date IS NOT NULL
    AND a.last_service_date IS NOT NULL AND b.last_service_date IS NOT NULL
),
olds AS (SELECT s.*, d.service_id AS id, list(d.service_date) AS days FROM spans s JOIN service_dates d
         ON d.feed_id = s.previous_feed_id AND d.service_date BETWEEN s.lo AND s.hi GROUP BY ALL),
news AS (SELECT s.*, d.service_id AS id, list(d.service_date) AS days FROM spans s JOIN service_dates d
         ON d.feed_id = s.feed_id AND d.service_date BETWEEN s.lo AND s.hi GROUP BY ALL),
shared AS (
  SELECT o.agency_slug, o.feed_id, o.previous_feed_id, o.id AS old_id, n.id AS new_id,
         len(list_intersect(o.days, n.days)) / len(list_distinct(list_concat(o.days, n.days))) AS overlap
  FROM olds o JOIN news n ON n.agency_slug = o.agency_slug AND n.feed_id = o.feed_id
),
matched AS (
  SELECT * FROM shared o WHERE overlap > 0 AND NOT EXISTS (
    SELECT 1 FROM shared x WHERE x.agency_slug = o.agency_slug AND x.feed_id = o.feed_id
      AND (x.old_id = o.old_id OR x.new_id = o.new_id) AND x.overlap > o.overlap)
)
SELECT agency_slug, feed_id, previous_feed_id, old_id AS old_service_id, new_id AS new_service_id, overlap FROM matched
UNION ALL
SELECT agency_slug, feed_id, previous_feed_id, id, NULL, NULL FROM olds o
WHERE NOT EXISTS (SELECT 1 FROM matched m WHERE m.agency_slug = o.agency_slug AND m.feed_id = o.feed_id AND m.old_id = o.id)
UNION ALL
SELECT agency_slug, feed_id, previous_feed_id, NULL, id, NULL FROM news o
WHERE NOT EXISTS (SELECT 1 FROM matched m WHERE m.agency_slug = o.agency_slug AND m.feed_id = o.feed_id AND m.new_id = o.id)
"""

FEED_VERSION_CHANGES_SQL = "WITH " + _PAIRS_CTE + ", sets AS (" + " UNION ALL ".join(
    _row_sets_sql(table, key) for table, key in (
        ("agency", "agency_id"), ("calendar", "service_id"), ("calendar_dates", "service_id"), ("routes", "route_id"),
        ("trips", "trip_id"), ("stop_times", "trip_id"), ("stops", "stop_id"), ("shapes", "shape_id"), ("shape_stops", "shape_id"))) + """),
new AS (SELECT p.*, s.table_name, s.id, s.rows FROM pairs p JOIN sets s ON s.feed_id = p.feed_id),
old AS (SELECT p.*, s.table_name, s.id, s.rows FROM pairs p JOIN sets s ON s.feed_id = p.previous_feed_id)
SELECT coalesce(n.agency_slug, o.agency_slug) AS agency_slug, coalesce(n.feed_id, o.feed_id) AS feed_id,
       coalesce(n.previous_feed_id, o.previous_feed_id) AS previous_feed_id, coalesce(n.table_name, o.table_name) AS table_name,
       coalesce(n.id, o.id) AS id, CASE WHEN o.rows IS NULL THEN 'added' WHEN n.rows IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM new n FULL JOIN old o ON n.agency_slug = o.agency_slug AND n.feed_id = o.feed_id AND n.table_name = o.table_name
  AND n.id IS NOT DISTINCT FROM o.id
WHERE n.rows IS DISTINCT FROM o.rows
"""
