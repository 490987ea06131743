-- Sample-and-site groups with two or more records.
WITH rec AS (
    SELECT file_name, line_no, line, split_part(file_name, '.', 1) AS sample_id,
           string_split(line, chr(9)) AS f
    FROM vcf_lines
    WHERE NOT starts_with(line, '#') AND NOT regexp_matches(line, '^[ \t]*$')
), fld AS (
    SELECT file_name, line_no, line, sample_id, len(f) AS n_fields,
           nullif(f[1], '') AS chrom, nullif(f[2], '') AS pos, nullif(f[3], '') AS id,
           nullif(f[4], '') AS ref, nullif(f[5], '') AS alt, nullif(f[6], '') AS qual,
           nullif(f[7], '') AS filter, nullif(f[8], '') AS info,
           nullif(f[9], '') AS format, nullif(f[10], '') AS sample
    FROM rec
)
SELECT sample_id, chrom, pos, id, ref, alt, qual, filter, count(*) AS n_records,
       min(line_no) AS first_line_no, count(DISTINCT line) AS n_distinct_lines
FROM fld GROUP BY ALL HAVING count(*) >= 2
