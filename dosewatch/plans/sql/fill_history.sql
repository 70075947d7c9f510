SELECT id AS medication_id, patient_id, code, description, start, previous_stop,
    date_diff('day', previous_stop::DATE, start::DATE)::INTEGER AS gap_days
FROM (
    SELECT *, lag(stop) OVER (PARTITION BY patient_id, code ORDER BY start, id) AS previous_stop
    FROM medications
    WHERE contains(lower(description), 'oral tablet')
)
