-- Total rows.
SELECT count(*) AS cnt FROM cohort_variants
