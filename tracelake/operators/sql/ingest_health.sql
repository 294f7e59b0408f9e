-- Per minute of ingest time: rows, traces, rate against the limit and end-to-visible lag.
WITH r AS (SELECT date_trunc('minute', ingest_time) AS minute, trace_id,
                  (epoch_us(ingest_time) - coalesce(end_time_unix_nano, start_time_unix_nano) // 1000) / 1000.0 AS lag_ms
           FROM otel_spans)
SELECT minute, count(*) AS spans, count(DISTINCT CASE WHEN trace_id <> '' THEN trace_id END) AS traces,
       count(*) > 120 AS over_limit, quantile_disc(lag_ms, 0.5) AS p50_lag_ms, quantile_disc(lag_ms, 0.99) AS p99_lag_ms,
       max(lag_ms) AS max_lag_ms
FROM r GROUP BY 1
