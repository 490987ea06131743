WITH positions AS (
  SELECT sample_id, chrom, trim(pos)::BIGINT AS pos,
         max(regexp_split_to_array(gt, '[/|]')[1] <> regexp_split_to_array(gt, '[/|]')[2])::INT AS het
  FROM population_variants
  WHERE regexp_full_match(gt, '[0-9]+[/|][0-9]+') AND regexp_full_match(trim(pos), '[0-9]{1,18}')
  GROUP BY ALL
), counted AS (
  SELECT *, sum(het) OVER (PARTITION BY sample_id, chrom ORDER BY pos) AS hets FROM positions
)
SELECT sample_id, chrom, min(pos) AS start_pos, max(pos) AS end_pos, max(pos) - min(pos) + 1 AS length, count(*) AS n_positions
FROM counted WHERE het = 0
GROUP BY sample_id, chrom, hets
HAVING count(*) >= 10 AND max(pos) - min(pos) + 1 >= 1000000
