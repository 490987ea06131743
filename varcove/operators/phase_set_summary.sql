-- Size and span of each phase set per sample.
SELECT sample_id, chrom, nullif(trim(ps, ' '), '') AS ps, count(*) AS n_rows,
       min(CASE WHEN regexp_matches(trim(pos, ' '), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(pos, ' ') AS BIGINT) END) AS min_pos, max(CASE WHEN regexp_matches(trim(pos, ' '), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(pos, ' ') AS BIGINT) END) AS max_pos,
       count(*) FILTER (WHERE contains(gt, '|')) AS n_phased
FROM cohort_variants WHERE nullif(trim(ps, ' '), '') IS NOT NULL GROUP BY ALL
