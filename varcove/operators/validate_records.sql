-- Records with shape problems and their sorted problem codes.
WITH rec AS (
    SELECT file_name, line_no, split_part(file_name, '.', 1) AS sample_id,
           string_split(line, chr(9)) AS f
    FROM vcf_lines
    WHERE NOT starts_with(line, '#') AND NOT regexp_matches(line, '^[ \t]*$')
), fld AS (
    SELECT file_name, line_no, sample_id, len(f) AS n_fields,
           nullif(f[2], '') AS pos, nullif(f[8], '') AS info,
           nullif(f[9], '') AS format, nullif(f[10], '') AS sample
    FROM rec
), parts AS (
    SELECT *,
           CASE WHEN info IS NOT NULL AND info <> '.' THEN string_split(info, ';') END AS items,
           string_split(format, ':') AS fkeys, string_split(sample, ':') AS fvals
    FROM fld
), flags AS (
    SELECT file_name, line_no, sample_id, list_filter([
        CASE WHEN coalesce(NOT regexp_matches(pos, '^[0-9]+$'), true) OR TRY_CAST(pos AS DECIMAL(38,0)) = 0 THEN 'bad_pos' END,
        CASE WHEN coalesce(len(list_filter(items, lambda x: ends_with(x, '='))) > 0, false)
               OR (format IS NOT NULL AND coalesce(len(list_filter(fvals, lambda v: v = '')) > 0, false)) THEN 'empty_value' END,
        CASE WHEN coalesce(len(list_filter(items, lambda x: len(string_split(x, '=')) > 2)) > 0, false) THEN 'extra_equals' END,
        CASE WHEN format IS NOT NULL AND sample IS NOT NULL AND len(fkeys) <> len(fvals) THEN 'format_length' END,
        CASE WHEN n_fields < 8 THEN 'few_fields' END,
        CASE WHEN info = '.' THEN 'info_dot' END,
        CASE WHEN format IS NOT NULL AND sample IS NULL THEN 'no_sample' END,
        CASE WHEN coalesce(len(list_distinct([lower(split_part(x, '=', 1)) for x in items])) < len(items), false)
               OR coalesce(len(list_distinct([lower(x) for x in fkeys])) < len(fkeys), false) THEN 'repeated_key' END
    ], lambda c: c IS NOT NULL) AS problems
    FROM parts
)
SELECT file_name, line_no, sample_id, problems FROM flags WHERE len(problems) > 0
