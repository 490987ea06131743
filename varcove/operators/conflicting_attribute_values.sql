-- Record keys carrying two or more distinct values.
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
), info_items AS (
    SELECT file_name, line_no, sample_id, chrom, pos, id, ref, alt, qual, filter,
           unnest(string_split(info, ';')) AS item,
           generate_subscripts(string_split(info, ';'), 1) AS idx
    FROM fld WHERE info IS NOT NULL AND info <> '.'
), format_items AS (
    SELECT file_name, line_no, sample_id, chrom, pos, id, ref, alt, qual, filter, sample,
           unnest(string_split(format, ':')) AS k,
           generate_subscripts(string_split(format, ':'), 1) AS idx
    FROM fld WHERE format IS NOT NULL
), attrs AS (
    SELECT file_name, line_no, sample_id, chrom, pos, id, ref, alt, qual, filter,
           'INFO' AS source, idx, split_part(item, '=', 1) AS key,
           CASE WHEN strpos(item, '=') > 0 THEN string_split(item, '=')[2] END AS value
    FROM info_items
    UNION ALL
    SELECT file_name, line_no, sample_id, chrom, pos, id, ref, alt, qual, filter,
           'FORMAT' AS source, idx, k AS key, string_split(sample, ':')[idx] AS value
    FROM format_items WHERE string_split(sample, ':')[idx] IS NOT NULL
), numbered AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY file_name, line_no
                  ORDER BY CASE source WHEN 'INFO' THEN 0 ELSE 1 END, idx) - 1 AS INTEGER) AS attr_index
    FROM attrs
)
SELECT file_name, line_no, lower(key) AS key,
       arg_min(value, CASE source WHEN 'INFO' THEN 0 ELSE 1 END * 1000000 + idx) AS kept_value,
       count(DISTINCT value) AS n_values
FROM attrs WHERE value IS NOT NULL
GROUP BY file_name, line_no, lower(key) HAVING count(DISTINCT value) >= 2
