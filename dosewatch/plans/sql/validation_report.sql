-- uses: row_counts, check_results, quality_score, reasoncode_null_rates
SELECT 'check' AS section, check_name AS item, table_name, violations AS amount,
    applicable AS base, rate AS percent
FROM check_results
UNION ALL
SELECT 'rows', 'row_count', table_name, row_count, NULL, NULL FROM row_counts
UNION ALL
SELECT 'overall', 'quality_score', 'TOTAL', total_rows - violations, total_rows, score
FROM quality_score
UNION ALL
SELECT 'reasoncode', population, 'medications', missing, fills, percent FROM reasoncode_null_rates
