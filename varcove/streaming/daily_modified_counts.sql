-- On-time files and record lines per UTC day of modification.
WITH r AS (
    SELECT file_name, CAST(make_timestamp(epoch_us(file_modified_at)) AS DATE) AS day,
           NOT starts_with(line, '#') AND NOT regexp_matches(line, '^[ \t]*$') AS is_rec
    FROM vcf_lines WHERE epoch_us(landed_at) - epoch_us(file_modified_at) <= 7 * 86400000000
)
SELECT day, count(DISTINCT file_name) AS n_files, count(*) FILTER (WHERE is_rec) AS n_records
FROM r GROUP BY day
