-- Files whose sample ids clash exactly or only by letter case.
WITH files AS (
    SELECT DISTINCT file_name, split_part(file_name, '.', 1) AS sample_id FROM vcf_lines
), c AS (
    SELECT *, lower(sample_id) AS folded_id,
           count(*) OVER (PARTITION BY lower(sample_id)) AS n_folded,
           count(*) OVER (PARTITION BY sample_id) AS n_exact
    FROM files
)
SELECT folded_id, file_name, sample_id, n_exact >= 2 AS exact_clash FROM c WHERE n_folded >= 2
