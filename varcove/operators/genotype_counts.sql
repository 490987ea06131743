-- Rows per sample and genotype text.
SELECT sample_id, gt, count(*) AS cnt FROM cohort_variants GROUP BY ALL
