-- Every column of the seven tables, with its type.
SELECT table_name, column_name, data_type
FROM information_schema.columns
WHERE table_name IN (
    'patients', 'encounters', 'conditions', 'medications', 'observations', 'careplans', 'allergies'
)
