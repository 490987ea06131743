-- Rows per sample and variant kind.
SELECT sample_id,
       CASE WHEN contains(alt, ',') THEN 'multiallelic'
            WHEN alt IS NULL OR alt = '.' THEN 'none'
            WHEN length(ref) = 1 AND length(alt) = 1 THEN 'snv'
            WHEN length(ref) < length(alt) THEN 'insertion'
            WHEN length(ref) > length(alt) THEN 'deletion'
            ELSE 'mnv' END AS variant_type,
       count(*) AS cnt
FROM cohort_variants GROUP BY ALL
