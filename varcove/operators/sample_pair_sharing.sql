-- Pairs of samples sharing sites, with Jaccard similarity.
WITH s AS (SELECT DISTINCT sample_id, chrom, pos, ref, alt FROM cohort_variants),
n AS (SELECT sample_id, count(*) AS n FROM s GROUP BY sample_id),
p AS (
    SELECT a.sample_id AS sample_a, b.sample_id AS sample_b, count(*) AS n_shared
    FROM s a JOIN s b ON a.chrom IS NOT DISTINCT FROM b.chrom AND a.pos IS NOT DISTINCT FROM b.pos
     AND a.ref IS NOT DISTINCT FROM b.ref AND a.alt IS NOT DISTINCT FROM b.alt
     AND a.sample_id COLLATE C < b.sample_id COLLATE C
    GROUP BY ALL
)
SELECT sample_a, sample_b, n_shared, na.n AS n_a, nb.n AS n_b,
       n_shared / (na.n + nb.n - n_shared) AS jaccard
FROM p JOIN n na ON na.sample_id = sample_a JOIN n nb ON nb.sample_id = sample_b
