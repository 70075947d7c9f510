-- uses: violations, rule_populations
SELECT row_number() OVER (ORDER BY rule_number, record_id) AS id, violations.*
FROM violations JOIN rule_populations USING (check_name, table_name)
