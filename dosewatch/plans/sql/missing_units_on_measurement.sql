SELECT 'missing_units_on_measurement' AS check_name, 'observations' AS table_name,
    id::VARCHAR AS record_id,
    format('Lab/vital-sign observation ({} - {}) has no units recorded', code, description)
        AS issue_description
FROM observations
WHERE units IS NULL AND category IN ('laboratory', 'vital-signs')
