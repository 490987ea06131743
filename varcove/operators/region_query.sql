-- Rows of chr1 between 1,000,000 and 5,000,000 inclusive.
SELECT * FROM cohort_variants WHERE chrom = 'chr1' AND CASE WHEN regexp_matches(trim(pos, ' '), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(pos, ' ') AS BIGINT) END BETWEEN 1000000 AND 5000000
