-- Staged rows shaped into the 32 cohort columns.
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
