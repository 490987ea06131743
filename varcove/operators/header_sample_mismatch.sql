-- Files whose header sample differs from the file name's sample id.
WITH hdr AS (
    SELECT file_name, arg_min(line, line_no) AS header
    FROM vcf_lines WHERE starts_with(line, '#CHROM') GROUP BY file_name
)
SELECT file_name, split_part(file_name, '.', 1) AS sample_id,
       string_split(header, chr(9))[10] AS header_sample
FROM hdr
WHERE string_split(header, chr(9))[10] IS NULL
   OR string_split(header, chr(9))[10] <> split_part(file_name, '.', 1)
