-- Assessments whose trace is in neither store.
SELECT DISTINCT annotation_id, trace_id, name, source, time FROM otel_annotations a
WHERE NOT EXISTS (SELECT 1 FROM otel_spans s WHERE s.trace_id = a.trace_id)
  AND NOT EXISTS (SELECT 1 FROM legacy_spans l WHERE l.trace_id = a.trace_id)
