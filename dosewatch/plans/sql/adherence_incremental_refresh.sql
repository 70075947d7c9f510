-- uses: medication_upsert
SELECT patient_id, code, description AS medication, count(gap) + 1 AS total_fills,
    max(gap)::INTEGER AS max_gap_days,
    if(max(gap) <= 30, 'adherent', 'non-adherent') AS adherence_status
FROM (
    SELECT *, date_diff('day', lag(stop::DATE) OVER series, start::DATE) AS gap
    FROM medication_upsert
    WHERE contains(lower(description), 'oral tablet') AND patient_id IN (SELECT id FROM patients)
    WINDOW series AS (PARTITION BY patient_id, code ORDER BY start, id)
)
GROUP BY patient_id, code, description
HAVING count(gap) >= 4
