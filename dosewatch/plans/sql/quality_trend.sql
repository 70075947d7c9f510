-- uses: violations
WITH records(table_name, record_id, day) AS (
    SELECT 'encounters', id, start::DATE FROM encounters
    UNION ALL SELECT 'conditions', id::VARCHAR, start FROM conditions
    UNION ALL SELECT 'medications', id::VARCHAR, start::DATE FROM medications
    UNION ALL SELECT 'observations', id::VARCHAR, date::DATE FROM observations
    UNION ALL SELECT 'careplans', id, start FROM careplans
)
SELECT table_name, date_trunc('month', day)::DATE AS month, count(DISTINCT record_id) AS row_count,
    count(check_name) AS violations,
    count(DISTINCT record_id) FILTER (check_name IS NOT NULL) AS flagged_rows,
    100 * (row_count - count(check_name)) / row_count AS score
FROM records LEFT JOIN violations USING (table_name, record_id)
GROUP BY table_name, month
