-- No rows remain.
SELECT * FROM cohort_variants WHERE false
