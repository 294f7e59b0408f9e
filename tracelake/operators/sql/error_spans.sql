-- The twenty newest errored spans at any depth.
SELECT CAST(row_number() OVER (ORDER BY time DESC, trace_id, span_id) AS INTEGER) AS rank,
       trace_id, span_id, name, status.code AS status_code, status.message AS status_message, time AS "at"
FROM otel_spans WHERE status.code = 'STATUS_CODE_ERROR'
ORDER BY time DESC, trace_id, span_id LIMIT 20
