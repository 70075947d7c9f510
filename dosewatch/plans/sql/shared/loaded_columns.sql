-- The columns that each kind of file must have, with their type, length limit and need of a value.
SELECT file_name || '.csv' AS file_name, unnest(names) AS column_name, kind, max_length, required
FROM (VALUES
    ('patients', ['Id'], 'text', 36, true),
    ('patients', ['BIRTHDATE'], 'date', NULL, true),
    ('patients', ['DEATHDATE'], 'date', NULL, false),
    ('patients', ['MARITAL'], 'text', 1, false),
    ('patients', ['RACE', 'ETHNICITY'], 'text', 20, true),
    ('patients', ['GENDER'], 'text', 1, true),
    ('patients', ['CITY', 'STATE', 'COUNTY'], 'text', 100, false),
    ('patients', ['ZIP'], 'text', 10, false),
    ('patients', ['LAT', 'LON'], 'number', NULL, false),
    ('patients', ['HEALTHCARE_EXPENSES', 'HEALTHCARE_COVERAGE', 'INCOME'], 'money', NULL, false),
    ('encounters', ['Id', 'PATIENT'], 'text', 36, true),
    ('encounters', ['START'], 'timestamp', NULL, true),
    ('encounters', ['STOP'], 'timestamp', NULL, false),
    ('encounters', ['ENCOUNTERCLASS'], 'text', 20, true),
    ('encounters', ['DESCRIPTION', 'REASONDESCRIPTION'], 'text', NULL, false),
    ('conditions', ['PATIENT', 'ENCOUNTER'], 'text', 36, true),
    ('conditions', ['START'], 'date', NULL, true),
    ('conditions', ['STOP'], 'date', NULL, false),
    ('conditions', ['CODE'], 'text', 20, true),
    ('conditions', ['DESCRIPTION'], 'text', 100, true),
    ('medications', ['PATIENT', 'ENCOUNTER'], 'text', 36, true),
    ('medications', ['CODE'], 'text', 20, true),
    ('medications', ['DESCRIPTION'], 'text', NULL, true),
    ('medications', ['START'], 'timestamp', NULL, true),
    ('medications', ['STOP'], 'timestamp', NULL, false),
    ('medications', ['DISPENSES'], 'int', NULL, false),
    ('medications', ['REASONCODE'], 'text', 20, false),
    ('medications', ['REASONDESCRIPTION'], 'text', NULL, false),
    ('observations', ['PATIENT'], 'text', 36, true),
    ('observations', ['ENCOUNTER'], 'text', 36, false),
    ('observations', ['DATE'], 'timestamp', NULL, true),
    ('observations', ['CATEGORY', 'UNITS'], 'text', 20, false),
    ('observations', ['CODE'], 'text', 20, true),
    ('observations', ['DESCRIPTION'], 'text', NULL, true),
    ('observations', ['VALUE', 'TYPE'], 'text', NULL, false),
    ('careplans', ['Id', 'PATIENT', 'ENCOUNTER'], 'text', 36, true),
    ('careplans', ['START'], 'date', NULL, true),
    ('careplans', ['STOP'], 'date', NULL, false),
    ('careplans', ['DESCRIPTION'], 'text', 100, true),
    ('careplans', ['REASONDESCRIPTION'], 'text', 100, false),
    ('allergies', ['PATIENT', 'ENCOUNTER'], 'text', 36, true),
    ('allergies', ['START'], 'date', NULL, true),
    ('allergies', ['STOP'], 'date', NULL, false),
    ('allergies', ['CODE'], 'text', 20, true),
    ('allergies', ['DESCRIPTION'], 'text', NULL, true),
    ('allergies', ['TYPE', 'CATEGORY'], 'text', 20, false),
    ('allergies', ['REACTION1', 'SEVERITY1', 'REACTION2', 'SEVERITY2'], 'text', 20, false),
    ('allergies', ['DESCRIPTION1', 'DESCRIPTION2'], 'text', NULL, false)
) AS listed(file_name, names, kind, max_length, required)
