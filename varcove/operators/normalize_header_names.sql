-- Header fields per file with normalized names and clashes.
WITH hdr AS (
    SELECT file_name, arg_min(line, line_no) AS header
    FROM vcf_lines WHERE starts_with(line, '#CHROM') GROUP BY file_name
), f AS (
    SELECT file_name, unnest(string_split(header, chr(9))) AS original,
           CAST(generate_subscripts(string_split(header, chr(9)), 1) AS INTEGER) AS position
    FROM hdr
), n AS (SELECT *, replace(lower(original), '#', '') AS normalized FROM f)
SELECT file_name, position, original, normalized,
       count(*) OVER (PARTITION BY file_name, normalized) > 1 AS clash
FROM n
