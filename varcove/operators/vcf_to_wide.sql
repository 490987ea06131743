-- Wide rows of vcf_lines for the 24 cohort keys, as plain SQL over the line
-- table: records, their INFO then FORMAT attributes, first non-null value per
-- lower-cased key by (line_no, file_name, attribute order), one row per sample
-- and site. Used to cross-check the DataFrame flattening.
WITH rec AS (
    SELECT file_name, line_no, split_part(file_name, '.', 1) AS sample_id,
           string_split(line, chr(9)) AS f
    FROM vcf_lines
    WHERE NOT starts_with(line, '#') AND NOT regexp_matches(line, '^[ \t]*$')
), fld AS (
    SELECT file_name, line_no, sample_id,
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
           0 AS src, idx, lower(split_part(item, '=', 1)) AS key,
           CASE WHEN strpos(item, '=') > 0 THEN string_split(item, '=')[2] END AS value
    FROM info_items
    UNION ALL
    SELECT file_name, line_no, sample_id, chrom, pos, id, ref, alt, qual, filter,
           1 AS src, idx, lower(k) AS key, string_split(sample, ':')[idx] AS value
    FROM format_items
), ranked AS (
    SELECT *, row_number() OVER (
               PARTITION BY sample_id, chrom, pos, id, ref, alt, qual, filter, key
               ORDER BY line_no, file_name, src, idx) AS rn
    FROM attrs WHERE value IS NOT NULL
), firsts AS (
    SELECT * FROM ranked WHERE rn = 1
), sites AS (
    SELECT DISTINCT sample_id, chrom, pos, id, ref, alt, qual, filter FROM fld
)
SELECT s.sample_id, s.chrom, s.pos, s.id, s.ref, s.alt, s.qual, s.filter,
       max(value) FILTER (WHERE key = 'ac') AS ac,
       max(value) FILTER (WHERE key = 'ad') AS ad,
       max(value) FILTER (WHERE key = 'af') AS af,
       max(value) FILTER (WHERE key = 'an') AS an,
       max(value) FILTER (WHERE key = 'dp') AS dp,
       max(value) FILTER (WHERE key = 'f1r2') AS f1r2,
       max(value) FILTER (WHERE key = 'f2r1') AS f2r1,
       max(value) FILTER (WHERE key = 'fractioninformativereads') AS fractioninformativereads,
       max(value) FILTER (WHERE key = 'fs') AS fs,
       max(value) FILTER (WHERE key = 'gp') AS gp,
       max(value) FILTER (WHERE key = 'gq') AS gq,
       max(value) FILTER (WHERE key = 'gt') AS gt,
       max(value) FILTER (WHERE key = 'lod') AS lod,
       max(value) FILTER (WHERE key = 'mb') AS mb,
       max(value) FILTER (WHERE key = 'mq') AS mq,
       max(value) FILTER (WHERE key = 'mqranksum') AS mqranksum,
       max(value) FILTER (WHERE key = 'pri') AS pri,
       max(value) FILTER (WHERE key = 'ps') AS ps,
       max(value) FILTER (WHERE key = 'qd') AS qd,
       max(value) FILTER (WHERE key = 'r2_5p_bias') AS r2_5p_bias,
       max(value) FILTER (WHERE key = 'readposranksum') AS readposranksum,
       max(value) FILTER (WHERE key = 'sb') AS sb,
       max(value) FILTER (WHERE key = 'sor') AS sor,
       max(value) FILTER (WHERE key = 'sq') AS sq
FROM sites AS s
LEFT JOIN firsts AS a
  ON a.sample_id IS NOT DISTINCT FROM s.sample_id AND a.chrom IS NOT DISTINCT FROM s.chrom
 AND a.pos IS NOT DISTINCT FROM s.pos AND a.id IS NOT DISTINCT FROM s.id
 AND a.ref IS NOT DISTINCT FROM s.ref AND a.alt IS NOT DISTINCT FROM s.alt
 AND a.qual IS NOT DISTINCT FROM s.qual AND a.filter IS NOT DISTINCT FROM s.filter
GROUP BY ALL
