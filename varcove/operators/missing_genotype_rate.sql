-- Share of rows with a missing genotype per sample.
SELECT sample_id, count(*) AS n_rows,
       count(*) FILTER (WHERE gt IS NULL OR trim(gt, ' ') = '' OR contains(gt, '.')) AS n_missing,
       count(*) FILTER (WHERE gt IS NULL OR trim(gt, ' ') = '' OR contains(gt, '.')) / count(*) AS missing_rate
FROM cohort_variants GROUP BY sample_id
