-- Every span row with its duration in milliseconds.
SELECT trace_id, span_id, name, (end_time_unix_nano - start_time_unix_nano) / 1e6 AS duration_ms FROM otel_spans
