SELECT priority, keyword, drug_class, count(id) AS fills, count(DISTINCT code) AS codes,
    count(DISTINCT description) AS descriptions, count(DISTINCT patient_id) AS patients,
    count(id) FILTER (priority = winner) AS winning_fills
FROM (
    SELECT *, min(priority) OVER (PARTITION BY id) AS winner
    FROM drug_keywords LEFT JOIN medications ON contains(lower(description), lower(keyword))
)
GROUP BY ALL
