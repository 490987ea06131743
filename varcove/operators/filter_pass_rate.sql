-- Share of rows passing all filters per sample.
SELECT sample_id, count(*) AS n_rows, count(*) FILTER (WHERE filter = 'PASS') AS n_pass,
       count(*) FILTER (WHERE filter = 'PASS') / count(*) AS pass_fraction
FROM cohort_variants GROUP BY sample_id
