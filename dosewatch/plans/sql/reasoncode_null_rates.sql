SELECT *, 100 * missing / nullif(fills, 0) AS percent
FROM (
    SELECT 'overall' AS population, count(*) AS fills, count(*) - count(reasoncode) AS missing
    FROM medications
    UNION ALL
    SELECT 'active', count(*), count(*) - count(reasoncode) FROM medications WHERE stop IS NULL
)
