-- Per-sample quality, depth and position range.
SELECT sample_id, count(*) AS n_rows, avg(CASE WHEN regexp_matches(trim(qual, ' '), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(trim(qual, ' ') AS DOUBLE) END) AS mean_qual, avg(CASE WHEN regexp_matches(trim(dp, ' '), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(dp, ' ') AS BIGINT) END) AS mean_dp,
       min(CASE WHEN regexp_matches(trim(pos, ' '), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(pos, ' ') AS BIGINT) END) AS min_pos, max(CASE WHEN regexp_matches(trim(pos, ' '), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(pos, ' ') AS BIGINT) END) AS max_pos
FROM cohort_variants GROUP BY sample_id
