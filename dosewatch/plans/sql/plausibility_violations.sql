WITH notation AS (
    SELECT *, value_numeric::VARCHAR AS shortest,
        try_cast(split_part(shortest, 'e', 2) AS INTEGER) AS exponent,
        regexp_replace(split_part(shortest, 'e', 1), '\D', '', 'g') AS digits,
        if(value_numeric < 0, '-', '') AS sign
    FROM observations
), readings AS (
    SELECT *, CASE
        WHEN exponent IS NULL THEN shortest
        WHEN exponent < 0 THEN sign || '0.' || repeat('0', -exponent - 1) || digits
        ELSE sign || rpad(digits, exponent + 1, '0') || '.0'
    END AS shown
    FROM notation
), amounts AS (
    SELECT id, unnest([1, 2, 3]) AS place,
        unnest(['income', 'healthcare_expenses', 'healthcare_coverage']) AS name,
        unnest([income, healthcare_expenses, healthcare_coverage]) AS amount
    FROM patients
)
SELECT 'negative_dollar_amount' AS check_name, 'patients' AS table_name, id AS record_id,
    arg_min(format('{} is negative ({})', name, amount::VARCHAR), place) AS issue_description
FROM amounts
WHERE amount < 0
GROUP BY id
UNION ALL
SELECT 'implausible_age_at_death', 'patients', id,
    format('Age at death is {:.1f} years', date_diff('day', birthdate, deathdate) / 365.25)
FROM patients
WHERE deathdate > birthdate + 43830
UNION ALL
SELECT 'implausible_height', 'observations', id::VARCHAR,
    format('Body Height value {} {} is outside 0-300cm', shown, ifnull(units, ''))
FROM readings
WHERE code = '8302-2' AND value_numeric NOT BETWEEN 0 AND 300
UNION ALL
SELECT 'implausible_pain_severity', 'observations', id::VARCHAR,
    format('Pain severity value {} is outside the 0-10 scale', shown)
FROM readings
WHERE code = '72514-3' AND value_numeric NOT BETWEEN 0 AND 10
