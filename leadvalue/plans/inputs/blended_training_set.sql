-- Real and synthetic rows on their shared columns; the latest fifth of the real rows is held out.
WITH both_origins AS (
    SELECT
        'real' AS origin,
        post_raw_row_no AS row_id,
        if(row_number() OVER (ORDER BY post_raw_row_no DESC) <= (count(*) OVER () + 4) // 5, 'test', 'train') AS split,
        carrier, interaction_weekday, interaction_day, interaction_month, age, age_range, COLUMNS('^zcta_usc_'),
        try_cast(regexp_extract(zip, '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1) AS DOUBLE) AS zip,
        state, gender, ltv
    FROM flat_training_table
    UNION ALL BY NAME
    SELECT
        'synthetic' AS origin, sale_id AS row_id, 'train' AS split,
        carrier, interaction_weekday, interaction_day, interaction_month, age,
        CASE
            WHEN age IS NULL OR age < 0 THEN 'Undefined' WHEN age < 65 THEN 'Less than 65'
            WHEN age < 75 THEN '65 to 75' WHEN age < 85 THEN '75 to 85' ELSE 'More than 85'
        END AS age_range,
        try_cast(regexp_extract(COLUMNS('^usc_.*'), '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1) AS DOUBLE) AS 'zcta_\0',
        zcta AS zip, state, gender, priced.ltv
    FROM synthetic_sales
    JOIN prepared_sales USING (sale_id)
    JOIN sales_ltv_by_state priced USING (sale_id)
)
SELECT
    origin, row_id, split, carrier, interaction_weekday, interaction_day, interaction_month, age, age_range,
    if(isfinite(COLUMNS('^zcta_usc_.*')), COLUMNS('^zcta_usc_.*'), NULL) AS '\0',
    try_cast(trunc(zip) AS HUGEINT)::VARCHAR AS zip,
    state, gender, ltv
FROM both_origins
