WITH RECURSIVE labels AS (
    SELECT DISTINCT code, lower(trim(description, ' ')) AS label FROM medications
), reached AS (
    SELECT code, code AS other FROM labels
    UNION
    SELECT reached.code, b.code
    FROM reached JOIN labels a ON a.code = other JOIN labels b USING (label)
)
SELECT reached.code, min(other) AS family_code, count(DISTINCT other) AS family_codes,
    count(*) AS family_fills, count(DISTINCT patient_id) AS family_patients
FROM reached JOIN medications f ON f.code = other
GROUP BY reached.code
