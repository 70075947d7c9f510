-- uses: fill_days
SELECT patient_id, drug_class, year, count(DISTINCT day) AS covered_days,
    make_date(year, 12, 31) - min(day) + 1 AS period_days, covered_days / period_days AS proportion
FROM (SELECT *, year(day)::INTEGER AS year FROM fill_days WHERE drug_class IS NOT NULL)
GROUP BY patient_id, drug_class, year
