-- uses: acute_visits, exposures
WITH reports AS (
    SELECT reasondescription AS stated,
        (SELECT list(drug_class) FROM exposures WHERE encounter_id = v.id) AS classes
    FROM acute_visits v
    WHERE reasondescription IS NOT NULL AND patient_id IN (SELECT id FROM patients)
), cells AS (
    SELECT drug_class, reason, count(DISTINCT encounter_id) AS a
    FROM exposures
    WHERE drug_class IS NOT NULL AND reason IS NOT NULL
    GROUP BY ALL
    HAVING a >= 3
), margins AS (
    SELECT *, (SELECT count(*) FROM reports WHERE list_contains(classes, drug_class)) - a AS b,
        (SELECT count(*) FROM reports WHERE stated = reason) - a AS c
    FROM cells
)
SELECT *, (a / (a + b)) / (nullif(c, 0) / (c + d)) AS reporting_ratio,
    a * d / nullif(b * c, 0) AS odds_ratio
FROM (SELECT *, (SELECT count(*) FROM reports) - a - b - c AS d FROM margins)
