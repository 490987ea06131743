-- Distinct-row differences for samples staged and loaded.
WITH staged AS (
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
       CAST(NULL AS VARCHAR) AS lod,
       nullif(trim(mb, ' '), '') AS mb,
       nullif(trim(mq, ' '), '') AS mq,
       nullif(trim(mqranksum, ' '), '') AS mqranksum,
       nullif(trim(pri, ' '), '') AS pri,
       nullif(trim(ps, ' '), '') AS ps,
       nullif(trim(qd, ' '), '') AS qd,
       CAST(NULL AS VARCHAR) AS r2_5p_bias,
       nullif(trim(readposranksum, ' '), '') AS readposranksum,
       nullif(trim(sb, ' '), '') AS sb,
       nullif(trim(sor, ' '), '') AS sor,
       CAST(NULL AS VARCHAR) AS sq
FROM staging_wide
), both_ids AS (
    SELECT DISTINCT sample_id FROM staged WHERE sample_id IN (SELECT sample_id FROM cohort_variants)
), s AS (SELECT DISTINCT * FROM staged WHERE sample_id IN (SELECT sample_id FROM both_ids)),
c AS (SELECT DISTINCT * FROM cohort_variants WHERE sample_id IN (SELECT sample_id FROM both_ids)),
j AS (
    SELECT coalesce(s.sample_id, c.sample_id) AS sample_id, s.sample_id IS NOT NULL AS in_s, c.sample_id IS NOT NULL AS in_c
    FROM s FULL OUTER JOIN c ON s.sample_id IS NOT DISTINCT FROM c.sample_id AND s.chrom IS NOT DISTINCT FROM c.chrom AND s.pos IS NOT DISTINCT FROM c.pos AND s.id IS NOT DISTINCT FROM c.id AND s.ref IS NOT DISTINCT FROM c.ref AND s.alt IS NOT DISTINCT FROM c.alt AND s.qual IS NOT DISTINCT FROM c.qual AND s.filter IS NOT DISTINCT FROM c.filter AND s.ac IS NOT DISTINCT FROM c.ac AND s.ad IS NOT DISTINCT FROM c.ad AND s.af IS NOT DISTINCT FROM c.af AND s.an IS NOT DISTINCT FROM c.an AND s.dp IS NOT DISTINCT FROM c.dp AND s.f1r2 IS NOT DISTINCT FROM c.f1r2 AND s.f2r1 IS NOT DISTINCT FROM c.f2r1 AND s.fractioninformativereads IS NOT DISTINCT FROM c.fractioninformativereads AND s.fs IS NOT DISTINCT FROM c.fs AND s.gp IS NOT DISTINCT FROM c.gp AND s.gq IS NOT DISTINCT FROM c.gq AND s.gt IS NOT DISTINCT FROM c.gt AND s.lod IS NOT DISTINCT FROM c.lod AND s.mb IS NOT DISTINCT FROM c.mb AND s.mq IS NOT DISTINCT FROM c.mq AND s.mqranksum IS NOT DISTINCT FROM c.mqranksum AND s.pri IS NOT DISTINCT FROM c.pri AND s.ps IS NOT DISTINCT FROM c.ps AND s.qd IS NOT DISTINCT FROM c.qd AND s.r2_5p_bias IS NOT DISTINCT FROM c.r2_5p_bias AND s.readposranksum IS NOT DISTINCT FROM c.readposranksum AND s.sb IS NOT DISTINCT FROM c.sb AND s.sor IS NOT DISTINCT FROM c.sor AND s.sq IS NOT DISTINCT FROM c.sq
)
SELECT sample_id, count(*) FILTER (WHERE in_s AND NOT in_c) AS only_staged,
       count(*) FILTER (WHERE in_c AND NOT in_s) AS only_cohort,
       count(*) FILTER (WHERE in_s AND in_c) AS in_both
FROM j GROUP BY sample_id
