-- uses: acute_visits
SELECT v.id AS encounter_id, code, patient_id, o.id AS observation_id, date AS reading_date,
    value_numeric, units
FROM acute_visits v JOIN observations o USING (patient_id)
WHERE category = 'vital-signs' AND value_numeric IS NOT NULL AND date <= start
QUALIFY row_number() OVER (PARTITION BY v.id, code ORDER BY date DESC, o.id DESC) = 1
