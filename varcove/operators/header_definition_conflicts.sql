WITH definitions AS (
  SELECT file_name,
         CASE WHEN starts_with(line, '##reference=') THEN 'reference'
              ELSE regexp_extract(line, '^##(FILTER|INFO|FORMAT|contig)=<ID=', 1) END AS section,
         CASE WHEN starts_with(line, '##reference=') THEN ''
              ELSE regexp_extract(line, '^##[A-Za-z]+=<ID=([^,>]*)', 1) END AS id,
         substr(line, instr(line, '=') + 1) AS definition
  FROM vcf_lines
), held AS (
  SELECT section, id, definition, count(DISTINCT file_name) AS n_files, min(file_name) AS first_file
  FROM definitions WHERE section <> '' GROUP BY section, id, definition
)
SELECT held.* FROM held
JOIN (SELECT section, id FROM held GROUP BY section, id HAVING count(*) > 1) USING (section, id)
