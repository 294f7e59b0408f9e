-- Span count, mean and exact 95th-percentile latency (ms) per span name.
SELECT name AS span_name,
       count(*) AS span_count,
       round(avg((end_time_unix_nano - start_time_unix_nano) / 1e6), 1) AS avg_ms,
       round(quantile_disc((end_time_unix_nano - start_time_unix_nano) / 1e6, 0.95), 1) AS p95_ms
FROM otel_spans
GROUP BY name
ORDER BY span_count DESC, span_name
