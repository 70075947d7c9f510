-- Every non-null value of the seven tables, as text.
SELECT table_name, column_name, value
FROM (
    SELECT 'patients' AS table_name, COLUMNS(*)::VARCHAR FROM patients
    UNION ALL BY NAME SELECT 'encounters' AS table_name, COLUMNS(*)::VARCHAR FROM encounters
    UNION ALL BY NAME SELECT 'conditions' AS table_name, COLUMNS(*)::VARCHAR FROM conditions
    UNION ALL BY NAME SELECT 'medications' AS table_name, COLUMNS(*)::VARCHAR FROM medications
    UNION ALL BY NAME SELECT 'observations' AS table_name, COLUMNS(*)::VARCHAR FROM observations
    UNION ALL BY NAME SELECT 'careplans' AS table_name, COLUMNS(*)::VARCHAR FROM careplans
    UNION ALL BY NAME SELECT 'allergies' AS table_name, COLUMNS(*)::VARCHAR FROM allergies
) UNPIVOT (value FOR column_name IN (COLUMNS(* EXCLUDE (table_name))))
