-- Each loaded field as every type that it can be read as.
-- uses: export_cells, loaded_columns
SELECT *,
    if(length(raw) > max_length, left(raw, greatest(max_length, length(rtrim(raw, ' ')))), raw)
        AS as_text,
    if(bare SIMILAR TO '\d{4}-\d\d-\d\d' AND bare >= '0001', try_cast(bare AS DATE), NULL)
        AS as_date,
    if(
        bare >= '0001' AND bare SIMILAR TO (
            '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?'
            || '(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?'
        ),
        try_cast(regexp_extract(bare, '^.{19}[.\d]*') AS TIMESTAMP) - to_minutes(coalesce(
            try_cast(zone[:3] AS INTEGER) * 60 + try_cast(zone[1] || zone[5:] AS INTEGER), 0
        )),
        NULL
    ) AS as_timestamp,
    if(isfinite(try_cast(digits AS DOUBLE)), try_cast(digits AS DOUBLE), NULL) AS as_number,
    if(try_cast(digits AS DECIMAL(38, 27)) % 1 = 0, try_cast(as_number AS INTEGER), NULL) AS as_int,
    try_cast(round(try_cast(digits AS DECIMAL(38, 27)), 2) AS DECIMAL(10, 2)) AS as_money
FROM (
    SELECT *, trim(raw, ' ') AS bare, regexp_extract(bare, '[+-]\d\d:\d\d$') AS zone,
        if(bare SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?', bare, NULL) AS digits
    FROM export_cells JOIN loaded_columns USING (file_name, column_name)
)
