WITH items AS (
  SELECT sample_id, chrom, CASE WHEN regexp_full_match(trim(pos), '[0-9]{1,18}') THEN trim(pos)::BIGINT END AS pos,
         id, ref, filter, gt, string_split(ad, ',') AS ad, string_split(alt, ',') AS alts,
         unnest(range(1, len(string_split(alt, ',')) + 1)) AS allele_no
  FROM cohort_variants WHERE alt IS NOT NULL
), written AS (
  SELECT *, coalesce(regexp_full_match(ref, '[ACGTNacgtn]+') AND regexp_full_match(alts[allele_no], '[ACGTNacgtn]+'), false) AS bases
  FROM items WHERE alts[allele_no] NOT IN ('', '.')
), upper_case AS (
  SELECT * EXCLUDE (ref), CASE WHEN bases THEN upper(ref) ELSE ref END AS ref,
         CASE WHEN bases THEN upper(alts[allele_no]) ELSE alts[allele_no] END AS alt
  FROM written
), ended AS (
  SELECT *, CASE WHEN bases THEN list_max(list_filter(range(0, least(length(ref), length(alt))), lambda k: right(ref, k) = right(alt, k))) ELSE 0 END AS tail
  FROM upper_case
), cut_end AS (
  SELECT * REPLACE (left(ref, length(ref) - tail) AS ref, left(alt, length(alt) - tail) AS alt) FROM ended
), begun AS (
  SELECT *, CASE WHEN bases THEN list_max(list_filter(range(0, least(length(ref), length(alt))), lambda k: left(ref, k) = left(alt, k))) ELSE 0 END AS head
  FROM cut_end
)
SELECT sample_id, chrom, pos + head AS pos, id, substr(ref, head + 1) AS ref, substr(alt, head + 1) AS alt, filter,
       allele_no::INT AS allele_no,
       coalesce(len(list_filter(regexp_split_to_array(gt, '[/|]'), lambda p: p = allele_no::VARCHAR)), 0)::INT AS allele_copies,
       CASE WHEN regexp_full_match(trim(ad[allele_no + 1]), '[0-9]{1,18}') THEN trim(ad[allele_no + 1])::BIGINT END AS allele_depth
FROM begun
