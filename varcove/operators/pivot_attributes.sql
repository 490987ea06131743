-- Long attributes pivoted to one row per sample and site.
WITH piv AS (
    SELECT s.sample_id, s.chrom, s.pos, s.id, s.ref, s.alt, s.qual, s.filter,
           arg_min(value, (record_id, attr_index)) FILTER (WHERE lower(key) = 'ac' AND value IS NOT NULL) AS ac,
           arg_min(value, (record_id, attr_index)) FILTER (WHERE lower(key) = 'ad' AND value IS NOT NULL) AS ad,
           arg_min(value, (record_id, attr_index)) FILTER (WHERE lower(key) = 'af' AND value IS NOT NULL) AS af,
           arg_min(value, (record_id, attr_index)) FILTER (WHERE lower(key) = 'an' AND value IS NOT NULL) AS an,
           arg_min(value, (record_id, attr_index)) FILTER (WHERE lower(key) = 'dp' AND value IS NOT NULL) AS dp,
           arg_min(value, (record_id, attr_index)) FILTER (WHERE lower(key) = 'f1r2' AND value IS NOT NULL) AS f1r2,
           arg_min(value, (record_id, attr_index)) FILTER (WHERE lower(key) = 'f2r1' AND value IS NOT NULL) AS f2r1,
           arg_min(value, (record_id, attr_index)) FILTER (WHERE lower(key) = 'fractioninformativereads' AND value IS NOT NULL) AS fractioninformativereads,
           arg_min(value, (record_id, attr_index)) FILTER (WHERE lower(key) = 'fs' AND value IS NOT NULL) AS fs,
           arg_min(value, (record_id, attr_index)) FILTER (WHERE lower(key) = 'gp' AND value IS NOT NULL) AS gp,
           arg_min(value, (record_id, attr_index)) FILTER (WHERE lower(key) = 'gq' AND value IS NOT NULL) AS gq,
           arg_min(value, (record_id, attr_index)) FILTER (WHERE lower(key) = 'gt' AND value IS NOT NULL) AS gt,
           arg_min(value, (record_id, attr_index)) FILTER (WHERE lower(key) = 'lod' AND value IS NOT NULL) AS lod,
           arg_min(value, (record_id, attr_index)) FILTER (WHERE lower(key) = 'mb' AND value IS NOT NULL) AS mb,
           arg_min(value, (record_id, attr_index)) FILTER (WHERE lower(key) = 'mq' AND value IS NOT NULL) AS mq,
           arg_min(value, (record_id, attr_index)) FILTER (WHERE lower(key) = 'mqranksum' AND value IS NOT NULL) AS mqranksum,
           arg_min(value, (record_id, attr_index)) FILTER (WHERE lower(key) = 'pri' AND value IS NOT NULL) AS pri,
           arg_min(value, (record_id, attr_index)) FILTER (WHERE lower(key) = 'ps' AND value IS NOT NULL) AS ps,
           arg_min(value, (record_id, attr_index)) FILTER (WHERE lower(key) = 'qd' AND value IS NOT NULL) AS qd,
           arg_min(value, (record_id, attr_index)) FILTER (WHERE lower(key) = 'r2_5p_bias' AND value IS NOT NULL) AS r2_5p_bias,
           arg_min(value, (record_id, attr_index)) FILTER (WHERE lower(key) = 'readposranksum' AND value IS NOT NULL) AS readposranksum,
           arg_min(value, (record_id, attr_index)) FILTER (WHERE lower(key) = 'sb' AND value IS NOT NULL) AS sb,
           arg_min(value, (record_id, attr_index)) FILTER (WHERE lower(key) = 'sor' AND value IS NOT NULL) AS sor,
           arg_min(value, (record_id, attr_index)) FILTER (WHERE lower(key) = 'sq' AND value IS NOT NULL) AS sq
    FROM variant_attributes s GROUP BY ALL
)
SELECT * FROM piv
