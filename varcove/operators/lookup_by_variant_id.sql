-- Rows whose id is one of the cohort's ids starting 'rs' and ending '7'.
SELECT * FROM cohort_variants WHERE id IN (SELECT id FROM cohort_variants WHERE starts_with(id, 'rs') AND ends_with(id, '7'))
