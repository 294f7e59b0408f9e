-- Per UTC day of span start: late rows and the largest lag.
SELECT CAST(time AS DATE) AS day, count(*) AS rows,
       count(*) FILTER (WHERE epoch_us(ingest_time) - epoch_us(time) > 3600e6) AS late_1h,
       count(*) FILTER (WHERE epoch_us(ingest_time) - epoch_us(time) > 86400e6) AS late_1d,
       max((epoch_us(ingest_time) - epoch_us(time)) / 1e6) AS max_lag_s,
       count(*) FILTER (WHERE CAST(ingest_time AS DATE) > CAST(time AS DATE)) AS other_day
FROM otel_spans GROUP BY 1
