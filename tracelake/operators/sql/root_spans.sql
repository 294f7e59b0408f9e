-- Root span rows as stored.
SELECT trace_id, span_id, parent_span_id, name, kind, start_time_unix_nano, end_time_unix_nano,
       time, status, experiment_id
FROM otel_spans WHERE parent_span_id IS NULL OR parent_span_id = ''
