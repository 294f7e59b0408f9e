-- Size, time range, users and failing traces per experiment.
SELECT experiment_id, count(*) AS rows,
       count(DISTINCT (trace_id, span_id)) AS spans,
       count(DISTINCT CASE WHEN trace_id <> '' THEN trace_id END) AS traces,
       min(time) AS first_time, max(time) AS last_time,
       count(DISTINCT attributes['user.id']) AS users,
       count(DISTINCT CASE WHEN status.code = 'STATUS_CODE_ERROR' AND trace_id <> '' THEN trace_id END) AS error_traces
FROM otel_spans GROUP BY experiment_id
