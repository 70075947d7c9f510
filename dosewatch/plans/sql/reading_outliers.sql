WITH centred AS (
    SELECT *, median(value_numeric) OVER (PARTITION BY code, units) AS median_value
    FROM observations
    WHERE value_numeric IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY code, units) >= 20
), spread AS (
    SELECT *, median(abs(value_numeric - median_value)) OVER (PARTITION BY code, units) AS mad
    FROM centred
)
SELECT id AS observation_id, code, units, value_numeric, median_value, mad,
    0.6745::DOUBLE * (value_numeric - median_value) / mad AS score
FROM spread
WHERE mad > 0 AND abs(score) > 3.5
