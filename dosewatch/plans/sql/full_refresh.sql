-- uses: export_records, file_faults, export_orphan_records, loaded_columns
WITH faults AS (
    SELECT * FROM file_faults
    UNION SELECT delivery_id, file_name, line_no FROM export_orphan_records
), judged AS (
    SELECT *, EXISTS (
        SELECT 1 FROM faults f
        WHERE f.delivery_id = r.delivery_id AND f.file_name = r.file_name
            AND f.line_no IN (1, r.line_no)
    ) AS bad
    FROM export_records r
), deliveries AS (
    SELECT delivery_id,
        count(DISTINCT file_name) FILTER (file_name IN (SELECT file_name FROM loaded_columns)) = 7
            AND delivery_id NOT IN (SELECT delivery_id FROM faults) AS loads
    FROM export_lines
    GROUP BY delivery_id
), expected AS (
    SELECT *, unnest((SELECT list(DISTINCT file_name) FROM loaded_columns)) AS file_name
    FROM deliveries
), files AS (
    SELECT delivery_id, file_name[:-5] AS table_name, if(loads, 'loaded', 'refused') AS status,
        count(line_no) AS records, count(*) FILTER (bad) AS bad_records,
        count(line_no) FILTER (loads) AS rows_loaded
    FROM expected LEFT JOIN judged USING (delivery_id, file_name)
    GROUP BY ALL
)
SELECT *, if(
    rows_loaded > 0 AND table_name NOT IN ('patients', 'encounters', 'careplans'),
    sum(rows_loaded) OVER (PARTITION BY table_name ORDER BY delivery_id) - rows_loaded + 1,
    NULL
)::BIGINT AS first_id
FROM files
