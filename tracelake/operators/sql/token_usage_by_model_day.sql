-- Daily model calls, errors and tokens per model over distinct LLM spans.
WITH s AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY trace_id, span_id
                                 ORDER BY ingest_time DESC, end_time_unix_nano DESC NULLS LAST) AS rn
    FROM otel_spans) WHERE rn = 1 AND attributes['span.type'] = 'LLM')
SELECT CAST(time AS DATE) AS day, attributes['model'] AS model, count(*) AS calls,
       count(*) FILTER (WHERE status.code = 'STATUS_CODE_ERROR') AS errors,
       CAST(coalesce(sum(TRY_CAST(attributes['tokens.input'] AS BIGINT)), 0) AS BIGINT) AS tokens_in,
       CAST(coalesce(sum(TRY_CAST(attributes['tokens.output'] AS BIGINT)), 0) AS BIGINT) AS tokens_out,
       count(*) FILTER (WHERE TRY_CAST(attributes['tokens.input'] AS BIGINT) IS NULL
                           OR TRY_CAST(attributes['tokens.output'] AS BIGINT) IS NULL) AS missing_tokens
FROM s GROUP BY ALL
