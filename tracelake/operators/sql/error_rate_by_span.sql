-- Share of errored distinct spans per span name.
WITH s AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY trace_id, span_id
                                 ORDER BY ingest_time DESC, end_time_unix_nano DESC NULLS LAST) AS rn
    FROM otel_spans) WHERE rn = 1)
SELECT name, count(*) AS spans,
       count(*) FILTER (WHERE status.code = 'STATUS_CODE_ERROR') AS error_spans,
       (count(*) FILTER (WHERE status.code = 'STATUS_CODE_ERROR'))::DOUBLE / count(*) AS error_rate
FROM s GROUP BY name
