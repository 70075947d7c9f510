-- A known patient's tablets of one code and description with at least four gaps.
-- uses: fill_history
SELECT patient_id, code, description AS medication, count(gap_days) + 1 AS total_fills,
    max(gap_days) AS max_gap_days,
    if(max(gap_days) <= 30, 'adherent', 'non-adherent') AS adherence_status
FROM fill_history
WHERE patient_id IN (SELECT id FROM patients)
GROUP BY patient_id, code, description
HAVING count(gap_days) >= 4
