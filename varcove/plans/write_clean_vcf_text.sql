-- Header lines, then records in order, per file.
WITH k AS (
    SELECT file_name, line_no, line, CASE WHEN starts_with(line, '#CHROM') THEN 0 ELSE 1 END AS r
    FROM vcf_lines
    WHERE starts_with(line, '#CHROM') OR (NOT starts_with(line, '#') AND NOT regexp_matches(line, '^[ \t]*$'))
)
SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY r, line_no) AS out_line_no, line FROM k
