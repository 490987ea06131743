-- Batch samples the cohort holds, with counts and equality.
WITH wide AS (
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
), batch AS (
SELECT nullif(trim(sample_id, ' '), '') AS sample_id,
       nullif(trim(chrom, ' '), '') AS chrom,
       nullif(trim(pos, ' '), '') AS pos,
       nullif(trim(id, ' '), '') AS id,
       nullif(trim(ref, ' '), '') AS ref,
       nullif(trim(alt, ' '), '') AS alt,
       nullif(trim(qual, ' '), '') AS qual,
       nullif(trim(filter, ' '), '') AS filter,
       nullif(trim(ac, ' '), '') AS ac,
       nullif(trim(ad, ' '), '') AS ad,
       nullif(trim(af, ' '), '') AS af,
       nullif(trim(an, ' '), '') AS an,
       nullif(trim(dp, ' '), '') AS dp,
       nullif(trim(f1r2, ' '), '') AS f1r2,
       nullif(trim(f2r1, ' '), '') AS f2r1,
       nullif(trim(fractioninformativereads, ' '), '') AS fractioninformativereads,
       nullif(trim(fs, ' '), '') AS fs,
       nullif(trim(gp, ' '), '') AS gp,
       nullif(trim(gq, ' '), '') AS gq,
       nullif(trim(gt, ' '), '') AS gt,
       nullif(trim(lod, ' '), '') AS lod,
       nullif(trim(mb, ' '), '') AS mb,
       nullif(trim(mq, ' '), '') AS mq,
       nullif(trim(mqranksum, ' '), '') AS mqranksum,
       nullif(trim(pri, ' '), '') AS pri,
       nullif(trim(ps, ' '), '') AS ps,
       nullif(trim(qd, ' '), '') AS qd,
       nullif(trim(r2_5p_bias, ' '), '') AS r2_5p_bias,
       nullif(trim(readposranksum, ' '), '') AS readposranksum,
       nullif(trim(sb, ' '), '') AS sb,
       nullif(trim(sor, ' '), '') AS sor,
       nullif(trim(sq, ' '), '') AS sq
FROM wide
), both_ids AS (
    SELECT DISTINCT sample_id FROM batch WHERE sample_id IN (SELECT sample_id FROM cohort_variants)
), b AS (SELECT *, count(*) AS n FROM batch WHERE sample_id IN (SELECT sample_id FROM both_ids) GROUP BY ALL),
c AS (SELECT *, count(*) AS n FROM cohort_variants WHERE sample_id IN (SELECT sample_id FROM both_ids) GROUP BY ALL),
j AS (
    SELECT coalesce(b.sample_id, c.sample_id) AS sample_id, coalesce(b.n, 0) AS nb, coalesce(c.n, 0) AS nc
    FROM b FULL OUTER JOIN c ON b.sample_id IS NOT DISTINCT FROM c.sample_id AND b.chrom IS NOT DISTINCT FROM c.chrom AND b.pos IS NOT DISTINCT FROM c.pos AND b.id IS NOT DISTINCT FROM c.id AND b.ref IS NOT DISTINCT FROM c.ref AND b.alt IS NOT DISTINCT FROM c.alt AND b.qual IS NOT DISTINCT FROM c.qual AND b.filter IS NOT DISTINCT FROM c.filter AND b.ac IS NOT DISTINCT FROM c.ac AND b.ad IS NOT DISTINCT FROM c.ad AND b.af IS NOT DISTINCT FROM c.af AND b.an IS NOT DISTINCT FROM c.an AND b.dp IS NOT DISTINCT FROM c.dp AND b.f1r2 IS NOT DISTINCT FROM c.f1r2 AND b.f2r1 IS NOT DISTINCT FROM c.f2r1 AND b.fractioninformativereads IS NOT DISTINCT FROM c.fractioninformativereads AND b.fs IS NOT DISTINCT FROM c.fs AND b.gp IS NOT DISTINCT FROM c.gp AND b.gq IS NOT DISTINCT FROM c.gq AND b.gt IS NOT DISTINCT FROM c.gt AND b.lod IS NOT DISTINCT FROM c.lod AND b.mb IS NOT DISTINCT FROM c.mb AND b.mq IS NOT DISTINCT FROM c.mq AND b.mqranksum IS NOT DISTINCT FROM c.mqranksum AND b.pri IS NOT DISTINCT FROM c.pri AND b.ps IS NOT DISTINCT FROM c.ps AND b.qd IS NOT DISTINCT FROM c.qd AND b.r2_5p_bias IS NOT DISTINCT FROM c.r2_5p_bias AND b.readposranksum IS NOT DISTINCT FROM c.readposranksum AND b.sb IS NOT DISTINCT FROM c.sb AND b.sor IS NOT DISTINCT FROM c.sor AND b.sq IS NOT DISTINCT FROM c.sq
)
SELECT sample_id, CAST(sum(nb) AS BIGINT) AS batch_rows, CAST(sum(nc) AS BIGINT) AS cohort_rows,
       bool_and(nb = nc) AS same_content
FROM j GROUP BY sample_id
