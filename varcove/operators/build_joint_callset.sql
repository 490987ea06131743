WITH calls AS (
  SELECT DISTINCT chrom, pos, ref, alt, sample_id, gt FROM cohort_variants
), listed AS (
  SELECT chrom, pos, ref, alt, count(DISTINCT sample_id) AS n_samples,
         list(sample_id ORDER BY sample_id NULLS FIRST, gt NULLS FIRST) AS sample_ids,
         list(gt ORDER BY sample_id NULLS FIRST, gt NULLS FIRST) AS gts
  FROM calls GROUP BY chrom, pos, ref, alt
), names AS (
  SELECT chrom, pos, ref, alt,
         coalesce(list(DISTINCT id ORDER BY id) FILTER (WHERE id NOT IN ('', '.')), []) AS ids
  FROM cohort_variants GROUP BY chrom, pos, ref, alt
)
SELECT l.chrom, l.pos, l.ref, l.alt, ids, n_samples, sample_ids, gts
FROM listed l JOIN names n
  ON l.chrom IS NOT DISTINCT FROM n.chrom AND l.pos IS NOT DISTINCT FROM n.pos
 AND l.ref IS NOT DISTINCT FROM n.ref AND l.alt IS NOT DISTINCT FROM n.alt
