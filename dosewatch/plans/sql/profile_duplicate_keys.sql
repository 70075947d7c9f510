WITH keys(table_name, copies, variants) AS (
    SELECT 'conditions', count(*), count(DISTINCT (stop, description))
    FROM conditions GROUP BY patient_id, encounter_id, code, start
    UNION ALL
    SELECT 'medications', count(*),
        count(DISTINCT (description, stop, dispenses, reasoncode, reasondescription))
    FROM medications GROUP BY patient_id, encounter_id, code, start
    UNION ALL
    SELECT 'observations', count(*),
        count(DISTINCT (category, description, value_numeric, value_text, units))
    FROM observations GROUP BY patient_id, encounter_id, code, date
    UNION ALL
    SELECT 'allergies', count(*), count(DISTINCT (
        stop, description, type, category,
        reaction1, description1, severity1, reaction2, description2, severity2
    ))
    FROM allergies GROUP BY patient_id, encounter_id, code, start
)
SELECT table_name, coalesce(sum(copies), 0)::BIGINT AS row_count, count(copies) AS distinct_keys,
    count(*) FILTER (copies > 1) AS repeated_keys, row_count - distinct_keys AS duplicate_rows,
    count(*) FILTER (variants > 1) AS conflicting_keys
FROM (SELECT unnest(['conditions', 'medications', 'observations', 'allergies']) AS table_name)
LEFT JOIN keys USING (table_name)
GROUP BY table_name
