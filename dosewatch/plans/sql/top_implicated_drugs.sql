-- uses: exposures
SELECT (row_number() OVER (ORDER BY count(*) DESC, description))::INTEGER AS position,
    description AS medication_description, count(*) AS exposure_rows
FROM exposures
GROUP BY description
QUALIFY position <= 3
