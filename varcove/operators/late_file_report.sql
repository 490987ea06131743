-- Files landing more than seven days after modification.
WITH t AS (
    SELECT file_name, max(file_modified_at) AS file_modified_at, max(landed_at) AS landed_at
    FROM vcf_lines GROUP BY file_name
), d AS (SELECT *, epoch_us(landed_at) - epoch_us(file_modified_at) AS delay_us FROM t)
SELECT file_name, split_part(file_name, '.', 1) AS sample_id, file_modified_at, landed_at,
       CAST(floor(delay_us / 86400000000) AS INTEGER) AS delay_days
FROM d WHERE delay_us > 7 * 86400000000
