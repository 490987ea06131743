-- The cohort as its VCF files tell it: site fields without a value are '.', empty attributes are null.
SELECT sample_id,
       coalesce(nullif(chrom, ''), '.') AS chrom, coalesce(nullif(pos, ''), '.') AS pos,
       coalesce(nullif(id, ''), '.') AS id, coalesce(nullif(ref, ''), '.') AS ref,
       coalesce(nullif(alt, ''), '.') AS alt, coalesce(nullif(qual, ''), '.') AS qual,
       coalesce(nullif(filter, ''), '.') AS filter,
       nullif(COLUMNS(* EXCLUDE (sample_id, chrom, pos, id, ref, alt, qual, filter)), '')
FROM cohort_variants
