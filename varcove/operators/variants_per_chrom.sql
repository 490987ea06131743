-- Rows per sample and chromosome.
SELECT sample_id, chrom, count(*) AS cnt FROM cohort_variants GROUP BY ALL
