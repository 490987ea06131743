-- Heterozygous and homozygous-alternate calls per sample.
WITH c AS (
    SELECT sample_id, string_split_regex(gt, '[/|]') AS a FROM cohort_variants
), k AS (
    SELECT sample_id,
           coalesce(len(a) = 2 AND regexp_matches(a[1], '^[0-9]+$') AND regexp_matches(a[2], '^[0-9]+$') AND a[1] <> a[2], false) AS het,
           coalesce(len(a) = 2 AND regexp_matches(a[1], '^[0-9]+$') AND a[1] = a[2] AND a[1] <> '0', false) AS hom
    FROM c
)
SELECT sample_id, count(*) FILTER (WHERE het) AS n_het, count(*) FILTER (WHERE hom) AS n_hom_alt,
       CASE WHEN count(*) FILTER (WHERE hom) > 0 THEN count(*) FILTER (WHERE het) / count(*) FILTER (WHERE hom) END AS het_hom_ratio
FROM k GROUP BY sample_id
