-- uses: row_counts, violations
SELECT *, 100 * (total_rows - violations) / nullif(total_rows, 0) AS score
FROM (
    SELECT row_count AS total_rows, (SELECT count(*) FROM violations) AS violations
    FROM row_counts
    WHERE table_name = 'TOTAL'
)
