-- LLM spans with model and parsed token counts.
SELECT trace_id, span_id, name, time, attributes['model'] AS model,
       TRY_CAST(attributes['tokens.input'] AS BIGINT) AS tokens_input,
       TRY_CAST(attributes['tokens.output'] AS BIGINT) AS tokens_output
FROM otel_spans WHERE attributes['span.type'] = 'LLM'
