-- Readiness check per trace id.
WITH ids AS (SELECT DISTINCT trace_id, span_id FROM otel_spans),
c AS (
  SELECT trace_id, count(DISTINCT span_id) AS spans, count(*) AS n,
         count(DISTINCT CASE WHEN parent_span_id IS NULL OR parent_span_id = '' THEN span_id END) AS roots
  FROM otel_spans GROUP BY trace_id),
m AS (
  SELECT p.trace_id, count(*) AS missing_parents FROM (
    SELECT DISTINCT trace_id, parent_span_id FROM otel_spans
    WHERE parent_span_id IS NOT NULL AND parent_span_id <> '') p
  WHERE NOT EXISTS (SELECT 1 FROM ids WHERE ids.trace_id = p.trace_id AND ids.span_id = p.parent_span_id)
  GROUP BY p.trace_id)
SELECT c.trace_id, c.spans, c.n - c.spans AS dup_rows, c.roots,
       coalesce(m.missing_parents, 0) AS missing_parents,
       CASE WHEN c.roots = 0 THEN 'no_root' WHEN c.roots > 1 THEN 'multi_root'
            WHEN coalesce(m.missing_parents, 0) > 0 THEN 'broken' ELSE 'complete' END AS status
FROM c LEFT JOIN m USING (trace_id)
