-- Cohort rows with numeric fields as numbers.
SELECT sample_id, chrom, CASE WHEN regexp_matches(trim(pos, ' '), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(pos, ' ') AS BIGINT) END AS pos, id, ref, alt, CASE WHEN regexp_matches(trim(qual, ' '), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(trim(qual, ' ') AS DOUBLE) END AS qual, filter, gt,
       CASE WHEN regexp_matches(trim(dp, ' '), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(dp, ' ') AS INTEGER) END AS dp, CASE WHEN regexp_matches(trim(gq, ' '), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(gq, ' ') AS INTEGER) END AS gq, CASE WHEN regexp_matches(trim(mq, ' '), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(trim(mq, ' ') AS DOUBLE) END AS mq, CASE WHEN regexp_matches(trim(qd, ' '), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(trim(qd, ' ') AS DOUBLE) END AS qd,
       CASE WHEN regexp_matches(trim(fs, ' '), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(trim(fs, ' ') AS DOUBLE) END AS fs, CASE WHEN regexp_matches(trim(sor, ' '), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(trim(sor, ' ') AS DOUBLE) END AS sor, CASE WHEN regexp_matches(trim(af, ' '), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(trim(af, ' ') AS DOUBLE) END AS af
FROM cohort_variants
