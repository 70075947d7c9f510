WITH diagnoses AS (
    SELECT patient_id, code, count(*) OVER (PARTITION BY code) AS holders
    FROM (SELECT DISTINCT patient_id, code FROM conditions)
)
SELECT a.code AS code_a, b.code AS code_b, count(*) AS patients_both, a.holders AS patients_a,
    b.holders AS patients_b,
    count(*) * (SELECT count(DISTINCT patient_id) FROM conditions) / (a.holders * b.holders) AS lift
FROM diagnoses a JOIN diagnoses b USING (patient_id)
WHERE a.code < b.code
GROUP BY a.code, b.code, a.holders, b.holders
HAVING count(*) >= 3
