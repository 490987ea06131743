-- Rows per sample, chromosome and one-megabase window.
WITH p AS (SELECT sample_id, chrom, CASE WHEN regexp_matches(trim(pos, ' '), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(pos, ' ') AS BIGINT) END AS p FROM cohort_variants)
SELECT sample_id, chrom, CAST(floor((p - 1) / 1000000) * 1000000 + 1 AS BIGINT) AS window_start, count(*) AS cnt
FROM p WHERE p >= 1 GROUP BY ALL
