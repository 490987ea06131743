-- Lines per file and kind.
SELECT file_name,
       CASE WHEN regexp_matches(line, '^[ \t]*$') THEN 'blank'
            WHEN starts_with(line, '##') THEN 'meta'
            WHEN starts_with(line, '#CHROM') THEN 'header'
            WHEN starts_with(line, '#') THEN 'comment'
            ELSE 'record' END AS line_class,
       count(*) AS n_lines
FROM vcf_lines GROUP BY ALL
