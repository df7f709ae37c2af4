"""SQL statements of what some queries return, over the landed tables as views.

They are written for DuckDB and serve as independent cross-checks of the
Spark plans in tests: same tables, a different engine, no shared code.
"""

from __future__ import annotations

# Good segments and the capture rows located in them.
_GOOD_ROWS = """
WITH seg AS (
  SELECT file_name, collector,
         try_cast(replace(interval_start, 'Z', '+00:00') AS TIMESTAMPTZ) AS interval_start,
         try_cast(interval_seconds AS BIGINT) AS interval_seconds, format
  FROM fie_segments),
good AS (
  SELECT * FROM seg
  WHERE format IS NOT DISTINCT FROM '2a' AND interval_start IS NOT NULL
    AND interval_seconds IS NOT NULL AND interval_seconds > 0),
located AS (
  SELECT r.*, g.interval_start, g.interval_seconds, g.collector,
         g.interval_start + to_seconds(r.capture_second) AS capture_time
  FROM fie_rows r JOIN good g USING (file_name))
"""

SUMMARIZE_FIES = _GOOD_ROWS + """
SELECT count(*) AS rows, count(DISTINCT pd_id) AS distinct_pds,
       min(capture_time) AS first_capture, max(capture_time) AS last_capture
FROM located
"""

LATE_CAPTURE_ROWS = _GOOD_ROWS + """
SELECT file_name, row_index, pd_id, capture_time,
       CAST(capture_second - interval_seconds AS BIGINT) AS seconds_late
FROM located WHERE capture_second >= interval_seconds
"""

FILTER_CAPTURE_TIME = _GOOD_ROWS + """
SELECT file_name, row_index, pd_id, capture_time FROM located
WHERE capture_time >= TIMESTAMPTZ '2026-10-02 06:00:01+00'
  AND capture_time < TIMESTAMPTZ '2026-10-03 18:00:00+00'
"""

SAMPLE_CAPTURE_PDS = _GOOD_ROWS + """
SELECT file_name, row_index, pd_id, capture_time FROM located
WHERE (('0x' || substr(md5(CAST(pd_id AS VARCHAR) || ':1'), 1, 15))::BIGINT) % 1000000 < 300000
"""

TOP_PDS_BY_CAPTURES = _GOOD_ROWS + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, pd_id) AS INTEGER) AS rank,
       pd_id, count(*) AS captures, count(*) / (SELECT count(*) FROM located) AS share
FROM located GROUP BY pd_id ORDER BY captures DESC, pd_id LIMIT 20
"""

DUPLICATE_CAPTURE_ROWS = """
SELECT file_name, count(*) AS groups, sum(n - 1) AS extra_rows FROM (
  SELECT file_name, count(*) AS n FROM fie_rows
  GROUP BY file_name, pd_id, capture_second, near_reply_addr, far_reply_addr,
           near_reply_age_s, far_reply_age_s, fie_transit_s
  HAVING count(*) > 1)
GROUP BY file_name
"""

_SEGMENTS = """
WITH seg AS (
  SELECT file_name, collector, format,
         try_cast(replace(interval_start, 'Z', '+00:00') AS TIMESTAMPTZ) AS interval_start,
         try_cast(interval_seconds AS BIGINT) AS interval_seconds
  FROM fie_segments),
good AS (
  SELECT * FROM seg
  WHERE format IS NOT DISTINCT FROM '2a' AND interval_start IS NOT NULL
    AND interval_seconds IS NOT NULL AND interval_seconds > 0)
"""

CAPTURE_MANIFEST = _SEGMENTS + """
SELECT s.file_name, s.collector, s.interval_start, s.interval_seconds,
       coalesce(c.n, 0) AS rows,
       CASE WHEN s.format IS DISTINCT FROM '2a' THEN 'bad_format'
            WHEN s.interval_start IS NULL THEN 'bad_start'
            WHEN s.interval_seconds IS NULL OR s.interval_seconds <= 0 THEN 'bad_length'
            ELSE 'ok' END AS status
FROM seg s LEFT JOIN (SELECT file_name, count(*) AS n FROM fie_rows GROUP BY file_name) c USING (file_name)
"""

CHECK_SEGMENT_LAYOUT = _SEGMENTS + """
SELECT collector, file_name, interval_start, previous_end,
       CASE WHEN delta < 0 THEN 'overlap' WHEN delta > 0 THEN 'gap' ELSE 'ok' END AS kind,
       delta AS delta_seconds
FROM (
  SELECT collector, file_name, interval_start,
         lag(interval_start) OVER w + to_seconds(lag(interval_seconds) OVER w) AS previous_end,
         epoch(interval_start)::BIGINT - (epoch(lag(interval_start) OVER w)::BIGINT + lag(interval_seconds) OVER w) AS delta
  FROM good WINDOW w AS (PARTITION BY collector ORDER BY interval_start, file_name))
WHERE previous_end IS NOT NULL
"""

REPLY_AGE_PROFILE = _GOOD_ROWS + """,
fam AS (
  SELECT CASE WHEN octet_length(near_reply_addr) = 4 THEN 4
              WHEN octet_length(near_reply_addr) = 16 AND
                   substr(hex(near_reply_addr), 1, 24) = '00000000000000000000FFFF' THEN 4
              WHEN octet_length(near_reply_addr) = 16 THEN 6 END AS family,
         near_reply_age_s, far_reply_age_s, fie_transit_s
  FROM located)
SELECT family, measure, value, count(*) AS rows FROM (
  SELECT family, 'near_age' AS measure, near_reply_age_s AS value FROM fam
  UNION ALL SELECT family, 'far_age', far_reply_age_s FROM fam
  UNION ALL SELECT family, 'transit', fie_transit_s FROM fam)
WHERE value IS NOT NULL GROUP BY ALL
"""

SLICE_CAPTURES = _GOOD_ROWS + """
SELECT ordinal, file_name, row_index, pd_id, capture_time FROM (
  SELECT row_number() OVER (ORDER BY interval_start, file_name, row_index) - 1 AS ordinal, *
  FROM located WHERE capture_time >= TIMESTAMPTZ '2026-10-01 12:00:00+00')
WHERE ordinal >= 1000 AND ordinal < 6000
"""

DECODE_PACKED_TIMES = """
WITH p AS (
  SELECT file_name, row_index, probing_directive_id, time_deltas,
         strptime(regexp_extract(file_name, '([0-9]{8}T[0-9]{6}Z)', 1), '%Y%m%dT%H%M%SZ')
           + to_seconds(capture_second) AS capture_time
  FROM packed_fies)
SELECT file_name, row_index, probing_directive_id, capture_time,
       CASE WHEN (time_deltas >> 0) & 63 <> 63 THEN capture_time - to_seconds((time_deltas >> 0) & 63) END,
       CASE WHEN (time_deltas >> 6) & 63 <> 63 THEN capture_time - to_seconds((time_deltas >> 6) & 63) END,
       CASE WHEN (time_deltas >> 12) & 63 <> 63 THEN capture_time - to_seconds((time_deltas >> 12) & 63) END,
       CASE WHEN (time_deltas >> 18) & 63 <> 63 THEN capture_time - to_seconds((time_deltas >> 18) & 63) END,
       CASE WHEN (time_deltas >> 24) & 63 <> 63 THEN capture_time - to_seconds((time_deltas >> 24) & 63) END
FROM p
"""

_RIB = """
WITH f AS (
  SELECT string_split(line, '|') AS parts FROM rib_lines),
v AS (
  SELECT parts[6] AS cidr, trim(parts[7]) AS path FROM f WHERE len(parts) >= 7),
o AS (
  SELECT cidr, regexp_split_to_array(path, '\\s+')[-1] AS origin FROM v WHERE cidr <> '' AND path <> ''),
votes AS (
  SELECT cidr, try_cast(origin AS BIGINT) AS asn, count(*) AS lines FROM o
  WHERE NOT starts_with(origin, '{') AND try_cast(origin AS BIGINT) IS NOT NULL GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY cidr ORDER BY lines DESC, asn) AS r,
         count(*) OVER (PARTITION BY cidr) AS origins FROM votes)
"""

BUILD_PREFIX_ORIGINS = _RIB + """
SELECT CASE WHEN contains(cidr, ':') THEN 6 ELSE 4 END AS family, cidr, asn, lines FROM ranked WHERE r = 1
"""

ORIGIN_CONFLICTS = _RIB + """
SELECT cidr, asn, lines, r = 1 AS chosen FROM ranked WHERE origins >= 2
"""

EXPORT_LITE_FIES = """
SELECT row_number() OVER (ORDER BY file_name, row_index) - 1 AS sequence_number, probing_directive_id,
       CASE WHEN octet_length(near_reply_address) = 4 THEN unhex('00000000000000000000FFFF') || near_reply_address
            WHEN octet_length(near_reply_address) = 16 THEN near_reply_address END,
       CASE WHEN octet_length(far_reply_address) = 4 THEN unhex('00000000000000000000FFFF') || far_reply_address
            WHEN octet_length(far_reply_address) = 16 THEN far_reply_address END,
       epoch(strptime(regexp_extract(file_name, '([0-9]{8}T[0-9]{6}Z)', 1), '%Y%m%dT%H%M%SZ'))::BIGINT
         + capture_second AS capture_timestamp
FROM packed_fies
"""

STATUS_HOURLY_RATES = """
WITH s AS (
  SELECT DISTINCT regexp_extract(file_name, '.*-(o[^-.]*)', 1) AS orchestrator,
         CAST(json_extract_string(line, '$.timestamp') AS TIMESTAMPTZ) AS ts,
         coalesce(json_extract(line, '$.current_pd_count')::BIGINT, 0) AS current_pd_count,
         coalesce(json_extract(line, '$.cumulative_insertions')::BIGINT, 0) AS ins,
         coalesce(json_extract(line, '$.cumulative_issuances')::BIGINT, 0) AS iss,
         coalesce(json_extract(line, '$.cumulative_updates')::BIGINT, 0) AS upd,
         coalesce(json_extract(line, '$.distinct_impacted_addrs')::BIGINT, 0) AS dia,
         coalesce(json_extract(line, '$.pds_clamped_at_min')::BIGINT, 0) AS cmin,
         coalesce(json_extract(line, '$.pds_clamped_at_max')::BIGINT, 0) AS cmax,
         coalesce(json_extract(line, '$.pds_with_full_history')::BIGINT, 0) AS fh,
         coalesce(json_extract(line, '$.update_channel_occupancy')::BIGINT, 0) AS uco,
         coalesce(json_extract(line, '$.insert_channel_occupancy')::BIGINT, 0) AS ico,
         coalesce(json_extract(line, '$.cumulative_late_occurrences')::BIGINT, 0) AS late,
         coalesce(json_extract(line, '$.aggregate_requested_rate')::DOUBLE, 0) AS arr,
         coalesce(json_extract(line, '$.aggregate_period_between_issuances')::DOUBLE, 0) AS apbi,
         coalesce(json_extract(line, '$.realized_issuance_rate')::DOUBLE, 0) AS rir,
         coalesce(json_extract(line, '$.realized_update_rate')::DOUBLE, 0) AS rur,
         coalesce(json_extract(line, '$.period_min')::DOUBLE, 0) AS pmin,
         coalesce(json_extract(line, '$.period_max')::DOUBLE, 0) AS pmax
  FROM event_lines
  WHERE json_valid(line) AND json_extract_string(line, '$.type') = 'CurrentStatusEvent')
SELECT orchestrator, date_trunc('hour', ts) AS hour, count(*) AS samples, max(iss) - min(iss) AS issuances,
       max(late) - min(late) AS late, max(current_pd_count) AS max_pd_count, avg(rir) AS mean_issuance_rate
FROM s GROUP BY ALL
"""

FILTER_CAPTURE_PDS = _GOOD_ROWS + """
SELECT file_name, row_index, pd_id, capture_time FROM located WHERE pd_id IN (1, 3, 7, 20000001, 40000002)
"""

SAMPLE_PERCENTAGES = _GOOD_ROWS + """
SELECT CAST(t.p AS INTEGER) AS tier_percent, file_name, row_index, pd_id, capture_time
FROM located, (VALUES (1), (5), (25), (50), (100)) t(p)
WHERE t.p = 100 OR (('0x' || substr(md5(CAST(pd_id AS VARCHAR) || ':0'), 1, 15))::BIGINT) % 1000000
                   < CAST(trunc(t.p / 100 * 1000000) AS BIGINT)
"""

PROFILE_SELECTION = _GOOD_ROWS + """,
m AS (SELECT * FROM located WHERE capture_time >= TIMESTAMPTZ '2026-10-02 00:00:00+00'
                              AND capture_time < TIMESTAMPTZ '2026-10-04 00:00:00+00'),
f AS (SELECT file_name, interval_start, count(*) AS matching_rows, count(DISTINCT pd_id) AS distinct_pds
      FROM m GROUP BY ALL),
o AS (SELECT *, coalesce(sum(matching_rows) OVER (ORDER BY interval_start, file_name
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before FROM f),
s AS (SELECT file_name, matching_rows, distinct_pds,
             CAST(greatest(least(before + matching_rows, 100000) - before, 0) AS BIGINT) AS selected_rows FROM o)
SELECT file_name, matching_rows, distinct_pds, selected_rows, CAST(selected_rows > 0 AS BIGINT) AS selected_files
FROM s
UNION ALL
SELECT NULL, (SELECT count(*) FROM m), (SELECT count(DISTINCT pd_id) FROM m),
       (SELECT sum(selected_rows) FROM s), (SELECT count(*) FROM s WHERE selected_rows > 0)
"""

MERGE_FIES = _SEGMENTS + """,
lay AS (
  SELECT collector, interval_start < lag(interval_start) OVER w + to_seconds(lag(interval_seconds) OVER w) AS overlap
  FROM good WINDOW w AS (PARTITION BY collector ORDER BY interval_start, file_name)),
ok AS (SELECT * FROM good WHERE collector NOT IN (SELECT collector FROM lay WHERE overlap))
SELECT ok.collector, ok.interval_start, r.row_index, r.pd_id,
       epoch(ok.interval_start)::BIGINT + r.capture_second AS capture_time,
       epoch(ok.interval_start)::BIGINT + r.capture_second - r.fie_transit_s AS fie_build_time,
       epoch(ok.interval_start)::BIGINT + r.capture_second - r.fie_transit_s - r.near_reply_age_s,
       epoch(ok.interval_start)::BIGINT + r.capture_second - r.fie_transit_s - r.far_reply_age_s,
       r.near_reply_addr, r.far_reply_addr
FROM fie_rows r JOIN ok USING (file_name)
"""

_COUNTERS = ["current_pd_count", "cumulative_insertions", "cumulative_issuances", "cumulative_updates",
             "distinct_impacted_addrs", "pds_clamped_at_min", "pds_clamped_at_max", "pds_with_full_history",
             "update_channel_occupancy", "insert_channel_occupancy", "cumulative_late_occurrences"]
_RATES = ["aggregate_requested_rate", "aggregate_period_between_issuances", "realized_issuance_rate",
          "realized_update_rate", "period_min", "period_max"]

EXTRACT_STATUSES = (
    "SELECT file_name, line_number, CAST(json_extract_string(line, '$.timestamp') AS TIMESTAMPTZ) AS timestamp, "
    + ", ".join(f"coalesce(json_extract(line, '$.{c}')::BIGINT, 0) AS {c}" for c in _COUNTERS) + ", "
    + ", ".join(f"coalesce(json_extract(line, '$.{c}')::DOUBLE, 0) AS {c}" for c in _RATES)
    + " FROM event_lines WHERE json_valid(line) AND json_extract_string(line, '$.type') = 'CurrentStatusEvent'")

ORACLE_SQL = {
    "summarize_fies": SUMMARIZE_FIES,
    "late_capture_rows": LATE_CAPTURE_ROWS,
    "filter_capture_time": FILTER_CAPTURE_TIME,
    "sample_capture_pds": SAMPLE_CAPTURE_PDS,
    "top_pds_by_captures": TOP_PDS_BY_CAPTURES,
    "duplicate_capture_rows": DUPLICATE_CAPTURE_ROWS,
    "capture_manifest": CAPTURE_MANIFEST,
    "check_segment_layout": CHECK_SEGMENT_LAYOUT,
    "reply_age_profile": REPLY_AGE_PROFILE,
    "slice_captures": SLICE_CAPTURES,
    "build_prefix_origins": BUILD_PREFIX_ORIGINS,
    "status_hourly_rates": STATUS_HOURLY_RATES,
    "filter_capture_pds": FILTER_CAPTURE_PDS,
    "sample_percentages": SAMPLE_PERCENTAGES,
    "profile_selection": PROFILE_SELECTION,
    "merge_fies": MERGE_FIES,
    "extract_statuses": EXTRACT_STATUSES,
}
