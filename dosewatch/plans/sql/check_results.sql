-- uses: violations, rule_populations
SELECT check_name, table_name, category, count(record_id) AS violations, applicable,
    if(applicable = 0, 0, 100 * count(record_id) / applicable) AS rate
FROM rule_populations LEFT JOIN violations USING (check_name, table_name)
GROUP BY check_name, table_name, category, applicable
