-- Non-blank lines of vcf_lines, unchanged.
SELECT file_name, line_no, line AS value FROM vcf_lines
WHERE NOT regexp_matches(line, '^[ \t]*$')
