-- Hits per knowledge entry served by distinct RETRIEVER spans.
WITH s AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY trace_id, span_id
                                 ORDER BY ingest_time DESC, end_time_unix_nano DESC NULLS LAST) AS rn
    FROM otel_spans) WHERE rn = 1 AND attributes['span.type'] = 'RETRIEVER'),
h AS (SELECT trace_id, unnest(TRY_CAST(json_extract_string(TRY_CAST(attributes['span.outputs'] AS JSON), '$[*].id') AS VARCHAR[])) AS entry_id FROM s)
SELECT entry_id, count(*) AS hits, count(DISTINCT trace_id) AS traces,
       entry_id IN (SELECT entry_id FROM knowledge_base) AS in_kb
FROM h WHERE entry_id IS NOT NULL GROUP BY entry_id
