WITH judged AS (
    SELECT code, reasoncode, (
        SELECT bool_or(f.start::DATE BETWEEN c.start AND coalesce(c.stop, 'infinity'))
        FROM conditions c
        WHERE c.patient_id = f.patient_id AND c.code = f.reasoncode
    ) AS active, EXISTS (
        SELECT 1 FROM careplans p
        WHERE p.patient_id = f.patient_id AND p.reasondescription = f.reasondescription
            AND f.start::DATE BETWEEN p.start AND coalesce(p.stop, 'infinity')
    ) AS planned
    FROM medications f
)
SELECT code, count(*) AS fills, count(*) - count(reasoncode) AS no_reason,
    count(*) FILTER (active) AS diagnosis_active,
    count(*) FILTER (NOT active) AS diagnosis_inactive,
    count(reasoncode) FILTER (active IS NULL) AS no_diagnosis,
    count(*) FILTER (planned) AS with_careplan
FROM judged
GROUP BY code
