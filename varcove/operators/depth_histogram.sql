-- Rows per sample and depth bin of ten.
SELECT sample_id, CAST(floor(CASE WHEN regexp_matches(trim(dp, ' '), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(dp, ' ') AS BIGINT) END / 10) * 10 AS INTEGER) AS bin_start, count(*) AS cnt
FROM cohort_variants GROUP BY ALL
