-- Agreement and Cohen's kappa between each model judge and human thumbs.
WITH h AS (SELECT trace_id, arg_max(value, (time, annotation_id)) AS human FROM otel_annotations
           WHERE name = 'user_feedback' AND source = 'HUMAN' AND value IS NOT NULL GROUP BY 1),
j AS (SELECT trace_id, name, arg_max(value, (time, annotation_id)) AS judge FROM otel_annotations
      WHERE source = 'LLM_JUDGE' AND value IS NOT NULL GROUP BY 1, 2),
p AS (SELECT name, count(*) AS pairs, count(*) FILTER (WHERE judge = human) AS agree,
             avg(human::INT) AS ph, avg(judge::INT) AS pj FROM j JOIN h USING (trace_id) GROUP BY name)
SELECT name, pairs, agree, agree / pairs AS agreement,
       CASE WHEN ph * pj + (1 - ph) * (1 - pj) <> 1
            THEN (agree / pairs - (ph * pj + (1 - ph) * (1 - pj))) / (1 - (ph * pj + (1 - ph) * (1 - pj))) END AS kappa
FROM p
