-- Occurrences of each lower-cased key in long attributes.
SELECT lower(key) AS key, count(*) AS n_rows, count(DISTINCT record_id) AS n_records,
       count(DISTINCT sample_id) AS n_samples, count(*) FILTER (WHERE value IS NULL) AS n_null,
       count(*) FILTER (WHERE value = '') AS n_empty, count(*) FILTER (WHERE value = '.') AS n_dot,
       count(DISTINCT key) AS n_spellings
FROM variant_attributes GROUP BY lower(key)
