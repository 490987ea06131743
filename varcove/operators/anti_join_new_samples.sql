-- Staged rows of samples absent from the cohort.
SELECT * FROM staging_wide WHERE sample_id NOT IN (SELECT sample_id FROM cohort_variants WHERE sample_id IS NOT NULL)
