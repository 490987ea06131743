-- Number and share of sites at each cohort allele count.
WITH d AS (SELECT DISTINCT sample_id, chrom, pos, ref, alt, gt FROM cohort_variants),
a AS (
    SELECT *, list_filter(string_split_regex(gt, '[/|]'), lambda x: regexp_matches(x, '^[0-9]+$')) AS called FROM d
), s AS (
    SELECT chrom, pos, ref, alt,
           CAST(sum(coalesce(len(list_filter(called, lambda x: x <> '0')), 0)) AS BIGINT) AS ac
    FROM a GROUP BY chrom, pos, ref, alt
)
SELECT ac, count(*) AS n_sites, count(*) / sum(count(*)) OVER () AS site_share
FROM s GROUP BY ac
