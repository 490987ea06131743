-- Share of rows with a known-variant id per sample.
SELECT sample_id, count(*) AS n_rows,
       count(*) FILTER (WHERE trim(id, ' ') IS NOT NULL AND trim(id, ' ') <> '.') AS n_known,
       count(*) FILTER (WHERE trim(id, ' ') IS NOT NULL AND trim(id, ' ') <> '.') / count(*) AS known_fraction
FROM cohort_variants GROUP BY sample_id
