-- The ten newest root spans.
SELECT CAST(row_number() OVER (ORDER BY time DESC, trace_id, span_id) AS INTEGER) AS rank,
       trace_id, span_id, name, kind, status.code AS status,
       (end_time_unix_nano - start_time_unix_nano) / 1e6 AS duration_ms, time AS started_at
FROM otel_spans WHERE parent_span_id IS NULL OR parent_span_id = ''
ORDER BY time DESC, trace_id, span_id LIMIT 10
