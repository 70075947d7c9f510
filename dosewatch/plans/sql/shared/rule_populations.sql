-- The eleven rules in log order, each with the number of rows that it could flag.
SELECT * FROM (
    SELECT 1, 'missing_units_on_measurement', 'observations', 'Completeness',
        count(*) FILTER (category IN ('laboratory', 'vital-signs')) FROM observations
    UNION ALL
    SELECT 2, 'deathdate_before_birthdate', 'patients', 'Consistency', count(*) FROM patients
    UNION ALL
    SELECT 3, 'stop_before_start', 'conditions', 'Consistency', count(stop) FROM conditions
    UNION ALL
    SELECT 4, 'stop_before_start', 'medications', 'Consistency', count(stop) FROM medications
    UNION ALL
    SELECT 5, 'stop_before_start', 'careplans', 'Consistency', count(stop) FROM careplans
    UNION ALL
    SELECT 6, 'stop_before_start', 'encounters', 'Consistency', count(stop) FROM encounters
    UNION ALL
    SELECT 7, 'encounter_after_death', 'encounters', 'Consistency', count(deathdate)
    FROM encounters JOIN patients ON patients.id = patient_id
    UNION ALL
    SELECT 8, 'negative_dollar_amount', 'patients', 'Plausibility', count(*) FROM patients
    UNION ALL
    SELECT 9, 'implausible_age_at_death', 'patients', 'Plausibility', count(deathdate) FROM patients
    UNION ALL
    SELECT 10, 'implausible_height', 'observations', 'Plausibility',
        count(*) FILTER (code = '8302-2') FROM observations
    UNION ALL
    SELECT 11, 'implausible_pain_severity', 'observations', 'Plausibility',
        count(*) FILTER (code = '72514-3') FROM observations
) AS rules(rule_number, check_name, table_name, category, applicable)
