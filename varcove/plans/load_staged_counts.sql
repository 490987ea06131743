-- Staged rows per sample.
SELECT sample_id, count(*) AS cnt FROM staging_wide GROUP BY sample_id
