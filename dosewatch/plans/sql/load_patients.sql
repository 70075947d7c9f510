-- uses: accepted_rows
SELECT texts['Id'] AS id, dates['BIRTHDATE'] AS birthdate, dates['DEATHDATE'] AS deathdate,
    texts['MARITAL'] AS marital, texts['RACE'] AS race, texts['ETHNICITY'] AS ethnicity,
    texts['GENDER'] AS gender, texts['CITY'] AS city, texts['STATE'] AS state,
    texts['COUNTY'] AS county, texts['ZIP'] AS zip, numbers['LAT'] AS lat, numbers['LON'] AS lon,
    amounts['HEALTHCARE_EXPENSES'] AS healthcare_expenses,
    amounts['HEALTHCARE_COVERAGE'] AS healthcare_coverage, amounts['INCOME'] AS income
FROM accepted_rows
WHERE file_name = 'patients.csv'
