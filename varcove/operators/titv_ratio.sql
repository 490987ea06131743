-- Transitions and transversions per sample.
WITH s AS (
    SELECT sample_id, upper(ref) || upper(alt) AS pair FROM cohort_variants
    WHERE upper(ref) IN ('A','C','G','T') AND upper(alt) IN ('A','C','G','T') AND upper(ref) <> upper(alt)
)
SELECT sample_id, count(*) FILTER (WHERE pair IN ('AG','GA','CT','TC')) AS n_ti,
       count(*) FILTER (WHERE pair NOT IN ('AG','GA','CT','TC')) AS n_tv,
       CASE WHEN count(*) FILTER (WHERE pair NOT IN ('AG','GA','CT','TC')) > 0 THEN
         count(*) FILTER (WHERE pair IN ('AG','GA','CT','TC')) / count(*) FILTER (WHERE pair NOT IN ('AG','GA','CT','TC')) END AS titv
FROM s GROUP BY sample_id
