-- The newest assessment per trace and name.
WITH a AS (SELECT DISTINCT * FROM otel_annotations),
r AS (SELECT *, row_number() OVER (PARTITION BY trace_id, name ORDER BY time DESC, annotation_id DESC) AS rn,
             count(DISTINCT annotation_id) OVER (PARTITION BY trace_id, name) AS versions FROM a)
SELECT trace_id, name, annotation_id, run_id, source, source_id, value, rationale, error, time, versions
FROM r WHERE rn = 1
