-- Allele count, number and frequency of every site.
WITH d AS (SELECT DISTINCT sample_id, chrom, pos, ref, alt, gt FROM cohort_variants),
a AS (
    SELECT *, list_filter(string_split_regex(gt, '[/|]'), lambda x: regexp_matches(x, '^[0-9]+$')) AS called FROM d
)
SELECT chrom, pos, ref, alt, count(DISTINCT sample_id) AS n_samples,
       CAST(sum(coalesce(len(list_filter(called, lambda x: x <> '0')), 0)) AS BIGINT) AS ac,
       CAST(sum(coalesce(len(called), 0)) AS BIGINT) AS an,
       CASE WHEN sum(coalesce(len(called), 0)) > 0 THEN sum(coalesce(len(list_filter(called, lambda x: x <> '0')), 0)) / sum(coalesce(len(called), 0)) END AS af
FROM a GROUP BY chrom, pos, ref, alt
