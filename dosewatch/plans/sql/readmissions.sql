-- uses: acute_visits
SELECT stay.id AS encounter_id, stay.patient_id, (
        SELECT count(DISTINCT code) FROM medications f
        WHERE f.patient_id = stay.patient_id
            AND stay.stop BETWEEN f.start AND coalesce(f.stop, 'infinity')
    ) AS discharge_medications,
    v.id AS next_encounter_id, (v.start::DATE - stay.stop::DATE)::INTEGER AS days_to_next,
    coalesce(days_to_next <= 30, false) AS readmitted
FROM encounters stay
LEFT JOIN acute_visits v ON v.patient_id = stay.patient_id AND v.start > stay.stop
WHERE stay.encounterclass = 'inpatient' AND stay.stop >= stay.start
QUALIFY row_number() OVER (PARTITION BY stay.id ORDER BY v.start, v.id) = 1
