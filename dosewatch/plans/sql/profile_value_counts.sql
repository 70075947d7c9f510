-- uses: stored_cells
SELECT table_name, column_name, value, count(*) AS row_count,
    count(*) / sum(count(*)) OVER (PARTITION BY table_name, column_name) AS share,
    (rank() OVER (PARTITION BY table_name, column_name ORDER BY count(*) DESC))::INTEGER
        AS frequency_rank
FROM stored_cells
WHERE table_name || '.' || column_name IN (
    'patients.marital', 'patients.race', 'patients.ethnicity', 'patients.gender',
    'encounters.encounterclass', 'conditions.description',
    'observations.category', 'observations.units',
    'allergies.type', 'allergies.category', 'allergies.severity1', 'allergies.severity2'
)
GROUP BY table_name, column_name, value
