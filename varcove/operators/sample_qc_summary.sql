-- One quality-control row per sample of the cohort.
WITH c AS (
    SELECT sample_id, filter, qual, dp, gt, string_split_regex(gt, '[/|]') AS a,
           CASE WHEN upper(ref) IN ('A','C','G','T') AND upper(alt) IN ('A','C','G','T') AND upper(ref) <> upper(alt)
                THEN CASE WHEN upper(ref) || upper(alt) IN ('AG','GA','CT','TC') THEN 'ti' ELSE 'tv' END END AS cls
    FROM cohort_variants
), k AS (
    SELECT *,
           coalesce(len(a) = 2 AND regexp_matches(a[1], '^[0-9]+$') AND regexp_matches(a[2], '^[0-9]+$') AND a[1] <> a[2], false) AS het,
           coalesce(len(a) = 2 AND regexp_matches(a[1], '^[0-9]+$') AND a[1] = a[2] AND a[1] <> '0', false) AS hom,
           gt IS NULL OR trim(gt, ' ') = '' OR contains(gt, '.') AS missing,
           CASE WHEN regexp_matches(trim(qual, ' '), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(trim(qual, ' ') AS DOUBLE) END AS q,
           CASE WHEN regexp_matches(trim(dp, ' '), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(dp, ' ') AS BIGINT) END AS d
    FROM c
), g AS (
    SELECT sample_id, count(*) AS n_rows, count(*) FILTER (WHERE filter = 'PASS') AS n_pass,
           count(*) FILTER (WHERE cls = 'ti') AS n_ti, count(*) FILTER (WHERE cls = 'tv') AS n_tv,
           count(*) FILTER (WHERE het) AS n_het, count(*) FILTER (WHERE hom) AS n_hom_alt,
           count(*) FILTER (WHERE missing) AS n_missing, avg(q) AS mean_qual, avg(d) AS mean_dp
    FROM k GROUP BY sample_id
)
SELECT sample_id, n_rows, n_pass, n_pass / n_rows AS pass_fraction,
       n_ti, n_tv, CASE WHEN n_tv > 0 THEN n_ti / n_tv END AS titv,
       n_het, n_hom_alt, CASE WHEN n_hom_alt > 0 THEN n_het / n_hom_alt END AS het_hom_ratio,
       n_missing, n_missing / n_rows AS missing_rate, mean_qual, mean_dp
FROM g
