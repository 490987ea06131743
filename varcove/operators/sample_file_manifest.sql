-- One row per file: sample, header sample, sizes and times.
WITH per_file AS (
    SELECT file_name,
           arg_min(line, line_no) FILTER (WHERE starts_with(line, '#CHROM')) AS header,
           count(*) FILTER (WHERE NOT starts_with(line, '#') AND NOT regexp_matches(line, '^[ \t]*$')) AS n_records,
           count(*) FILTER (WHERE starts_with(line, '##')) AS n_meta_lines,
           max(file_modified_at) AS file_modified_at, max(landed_at) AS landed_at
    FROM vcf_lines GROUP BY file_name
)
SELECT file_name, split_part(file_name, '.', 1) AS sample_id,
       string_split(header, chr(9))[10] AS header_sample,
       CAST(len(string_split(header, chr(9))) - 9 AS INTEGER) AS n_sample_columns,
       n_records, n_meta_lines, file_modified_at, landed_at
FROM per_file
