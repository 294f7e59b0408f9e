-- Token cost per variant of the reranker_v2 flag, at the price in force on each call's day.
WITH s AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY trace_id, span_id
                                 ORDER BY ingest_time DESC, end_time_unix_nano DESC NULLS LAST, start_time_unix_nano DESC, name DESC) AS rn
    FROM otel_spans) WHERE rn = 1),
roots AS (
  SELECT * FROM (
    SELECT trace_id, attributes['user.id'] AS user_id,
           row_number() OVER (PARTITION BY trace_id ORDER BY start_time_unix_nano, span_id) AS rn
    FROM s WHERE trace_id <> '' AND (parent_span_id IS NULL OR parent_span_id = '')) WHERE rn = 1),
calls AS (
  SELECT s.trace_id, s.span_id, s.time, CAST(s.time AS DATE) AS day, s.attributes['model'] AS model, r.user_id,
         coalesce(TRY_CAST(s.attributes['tokens.input'] AS BIGINT), 0) AS tin,
         coalesce(TRY_CAST(s.attributes['tokens.output'] AS BIGINT), 0) AS tout
  FROM s LEFT JOIN roots r USING (trace_id) WHERE s.attributes['span.type'] = 'LLM'),
v AS (
  SELECT c.trace_id, c.span_id, arg_max(f.variant, (f.assigned_at, f.assignment_id)) AS variant
  FROM calls c JOIN flag_assignments f ON f.user_id = c.user_id AND f.flag = 'reranker_v2' AND f.assigned_at <= c.time
  GROUP BY 1, 2),
p AS (
  SELECT c.trace_id, c.span_id, arg_max(m.input_price_per_1k, m.effective_from) AS pin,
         arg_max(m.output_price_per_1k, m.effective_from) AS pout
  FROM calls c JOIN model_prices m ON m.model = c.model AND m.effective_from <= c.day GROUP BY 1, 2)
SELECT coalesce(v.variant, 'unassigned') AS variant, count(*) AS calls, sum(tin)::BIGINT AS tokens_in,
       sum(tout)::BIGINT AS tokens_out,
       CAST(coalesce(sum(CAST(tin AS DECIMAL(18,0)) * p.pin / 1000 + CAST(tout AS DECIMAL(18,0)) * p.pout / 1000), 0) AS DECIMAL(38,9)) AS cost,
       count(*) FILTER (WHERE p.pin IS NULL) AS unpriced_calls
FROM calls c LEFT JOIN v USING (trace_id, span_id) LEFT JOIN p USING (trace_id, span_id)
GROUP BY 1
