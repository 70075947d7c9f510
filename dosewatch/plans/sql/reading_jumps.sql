SELECT id AS observation_id, patient_id, code, units, value_numeric,
    lag(id) OVER series AS previous_id, lag(value_numeric) OVER series AS previous_value
FROM observations
WHERE category IN ('laboratory', 'vital-signs') AND value_numeric IS NOT NULL
WINDOW series AS (PARTITION BY patient_id, code, units ORDER BY date, id)
QUALIFY previous_value > 0
    AND (value_numeric > 4 * previous_value OR 4 * value_numeric < previous_value)
