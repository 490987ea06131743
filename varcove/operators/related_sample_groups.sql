-- Samples grouped into connected components of Jaccard >= 0.5 links between
-- their site sets; each group is named by its smallest sample id.
WITH RECURSIVE s AS (
    SELECT DISTINCT sample_id, chrom, pos, ref, alt FROM cohort_variants
), n AS (
    SELECT sample_id, count(*) AS n FROM s GROUP BY sample_id
), shared AS (
    SELECT a.sample_id AS x, b.sample_id AS y, count(*) AS k
    FROM s a JOIN s b ON a.chrom IS NOT DISTINCT FROM b.chrom AND a.pos IS NOT DISTINCT FROM b.pos
     AND a.ref IS NOT DISTINCT FROM b.ref AND a.alt IS NOT DISTINCT FROM b.alt
     AND a.sample_id <> b.sample_id
    GROUP BY ALL
), links AS (
    SELECT x, y FROM shared JOIN n nx ON nx.sample_id = x JOIN n ny ON ny.sample_id = y
    WHERE k / (nx.n + ny.n - k) >= 0.5
), reach(a, b) AS (
    SELECT sample_id, sample_id FROM n
    UNION
    SELECT r.a, l.y FROM reach r JOIN links l ON r.b = l.x
)
SELECT a AS sample_id, min(b COLLATE C) AS group_id FROM reach GROUP BY a
