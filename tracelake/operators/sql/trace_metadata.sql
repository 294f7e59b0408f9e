-- One summary row per trace over its distinct spans.
WITH s AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY trace_id, span_id
                                 ORDER BY ingest_time DESC, end_time_unix_nano DESC NULLS LAST,
                                          start_time_unix_nano DESC, name DESC) AS rn
    FROM otel_spans WHERE trace_id <> '') WHERE rn = 1),
roots AS (
  SELECT * FROM (
    SELECT trace_id, span_id, name, status.code AS code, end_time_unix_nano AS e,
           attributes['span.inputs'] AS request, attributes['span.outputs'] AS response,
           row_number() OVER (PARTITION BY trace_id ORDER BY start_time_unix_nano, span_id) AS rn
    FROM s WHERE parent_span_id IS NULL OR parent_span_id = '') WHERE rn = 1),
agg AS (
  SELECT trace_id, min(time) AS start_time,
         (max(end_time_unix_nano) - min(start_time_unix_nano)) / 1e6 AS duration_ms,
         count(*) AS span_count,
         count(*) FILTER (WHERE status.code = 'STATUS_CODE_ERROR') AS error_span_count
  FROM s GROUP BY trace_id)
SELECT a.trace_id, a.start_time, a.duration_ms, r.name AS root_name,
       CASE WHEN r.trace_id IS NULL THEN NULL
            WHEN r.code = 'STATUS_CODE_ERROR' THEN 'ERROR'
            WHEN r.e IS NULL THEN 'IN_PROGRESS' ELSE 'OK' END AS state,
       r.request, r.response, a.span_count, a.error_span_count
FROM agg a LEFT JOIN roots r USING (trace_id)
