-- Rows per sample.
SELECT sample_id, count(*) AS cnt FROM cohort_variants GROUP BY sample_id
