-- The model input with gaps filled, once for each kind of scaling.
WITH figures AS (
    SELECT 'standardize' AS scaling, feature, avg(x) AS origin, stddev_pop(x) AS unit, min(x) < max(x) AS varies
    FROM numeric_cells WHERE split = 'train' GROUP BY feature
    UNION ALL
    SELECT 'min_max', feature, min(x), max(x) - min(x), min(x) < max(x)
    FROM numeric_cells WHERE split = 'train' GROUP BY feature
),
scaled AS (
    SELECT scaling, row_no, feature, if(varies, (x - origin) / unit, 0) AS z
    FROM numeric_cells JOIN figures USING (feature)
),
numbers AS (
    SELECT
        scaling, row_no,
        any_value(z) FILTER (feature = 'interaction_weekday') AS interaction_weekday,
        any_value(z) FILTER (feature = 'interaction_day') AS interaction_day,
        any_value(z) FILTER (feature = 'interaction_month') AS interaction_month,
        any_value(z) FILTER (feature = 'oep') AS oep,
        any_value(z) FILTER (feature = 'ma_oep') AS ma_oep,
        any_value(z) FILTER (feature = 'sep') AS sep,
        any_value(z) FILTER (feature = 'age') AS age,
        list(z ORDER BY feature) FILTER (feature ^@ 'jrn_') AS jrn_numbers,
        list(z ORDER BY feature) FILTER (feature ^@ 'zcta_') AS zcta_numbers,
        list(z ORDER BY feature) FILTER (feature ^@ 'tu_') AS tu_numbers
    FROM scaled
    GROUP BY scaling, row_no
),
texts AS (
    SELECT
        row_no, split,
        coalesce(COLUMNS('^(?:area_code|age_range|zcta_cms_.*|fips|county|tu_demo_occ.*|zip|state|city|gender)$'), 'N/A') AS '\0',
        ltv
    FROM flat_model_input
)
SELECT * FROM numbers JOIN texts USING (row_no)
