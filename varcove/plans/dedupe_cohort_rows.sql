-- Distinct rows.
SELECT DISTINCT * FROM cohort_variants
