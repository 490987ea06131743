-- The hundred sites carried by most samples.
WITH s AS (
    SELECT chrom, pos, ref, alt, count(DISTINCT sample_id) AS n_samples FROM cohort_variants GROUP BY ALL
)
SELECT CAST(row_number() OVER (ORDER BY n_samples DESC, chrom COLLATE C ASC NULLS FIRST, pos COLLATE C ASC NULLS FIRST,
       ref COLLATE C ASC NULLS FIRST, alt COLLATE C ASC NULLS FIRST) AS INTEGER) AS rank,
       chrom, pos, ref, alt, n_samples
FROM s ORDER BY rank LIMIT 100
