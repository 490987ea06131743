-- First twenty rows in order of all columns, nulls first.
SELECT * FROM cohort_variants ORDER BY sample_id COLLATE C ASC NULLS FIRST, chrom COLLATE C ASC NULLS FIRST, pos COLLATE C ASC NULLS FIRST, id COLLATE C ASC NULLS FIRST, ref COLLATE C ASC NULLS FIRST, alt COLLATE C ASC NULLS FIRST, qual COLLATE C ASC NULLS FIRST, filter COLLATE C ASC NULLS FIRST, ac COLLATE C ASC NULLS FIRST, ad COLLATE C ASC NULLS FIRST, af COLLATE C ASC NULLS FIRST, an COLLATE C ASC NULLS FIRST, dp COLLATE C ASC NULLS FIRST, f1r2 COLLATE C ASC NULLS FIRST, f2r1 COLLATE C ASC NULLS FIRST, fractioninformativereads COLLATE C ASC NULLS FIRST, fs COLLATE C ASC NULLS FIRST, gp COLLATE C ASC NULLS FIRST, gq COLLATE C ASC NULLS FIRST, gt COLLATE C ASC NULLS FIRST, lod COLLATE C ASC NULLS FIRST, mb COLLATE C ASC NULLS FIRST, mq COLLATE C ASC NULLS FIRST, mqranksum COLLATE C ASC NULLS FIRST, pri COLLATE C ASC NULLS FIRST, ps COLLATE C ASC NULLS FIRST, qd COLLATE C ASC NULLS FIRST, r2_5p_bias COLLATE C ASC NULLS FIRST, readposranksum COLLATE C ASC NULLS FIRST, sb COLLATE C ASC NULLS FIRST, sor COLLATE C ASC NULLS FIRST, sq COLLATE C ASC NULLS FIRST LIMIT 20
