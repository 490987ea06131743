-- Every row except those of sample CH000005.
SELECT * FROM cohort_variants WHERE sample_id IS DISTINCT FROM 'CH000005'
