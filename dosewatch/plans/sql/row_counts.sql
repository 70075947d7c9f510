WITH counts(table_name, row_count) AS (
    SELECT 'patients', count(*) FROM patients
    UNION ALL SELECT 'encounters', count(*) FROM encounters
    UNION ALL SELECT 'conditions', count(*) FROM conditions
    UNION ALL SELECT 'medications', count(*) FROM medications
    UNION ALL SELECT 'observations', count(*) FROM observations
    UNION ALL SELECT 'careplans', count(*) FROM careplans
    UNION ALL SELECT 'allergies', count(*) FROM allergies
)
SELECT * FROM counts UNION ALL SELECT 'TOTAL', sum(row_count)::BIGINT FROM counts
