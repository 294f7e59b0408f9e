-- Per UTC day: rows, spans, extra rows and spans with conflicting versions.
WITH v AS (SELECT trace_id, span_id, count(DISTINCT md5(CAST(row(parent_span_id, name, kind, start_time_unix_nano,
                 end_time_unix_nano, time, status, attributes, events, experiment_id, day) AS VARCHAR))) AS nv
           FROM otel_spans GROUP BY 1, 2),
d AS (SELECT CAST(time AS DATE) AS day, trace_id, span_id, count(*) AS n FROM otel_spans GROUP BY 1, 2, 3)
SELECT day, sum(n)::BIGINT AS rows, count(*) AS spans, (sum(n) - count(*))::BIGINT AS extra_rows,
       count(*) FILTER (WHERE nv > 1) AS conflicting
FROM d JOIN v USING (trace_id, span_id) GROUP BY day
