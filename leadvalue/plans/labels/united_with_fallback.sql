-- Each application's first ZIP, state, city and gender that is not a placeholder word.
WITH usable AS (
    SELECT application_id, nullif(nullif(upper(COLUMNS('.*(?:zip|state|city|gender).*')), 'NONE'), 'N/A') AS '\0'
    FROM flat_feature_table
)
SELECT
    application_id,
    coalesce(app_zip_code, pol_zip_code, tu_zip) AS zip,
    CASE
        WHEN app_zip_code IS NOT NULL THEN 'app_zip_code'
        WHEN pol_zip_code IS NOT NULL THEN 'pol_zip_code'
        WHEN tu_zip IS NOT NULL THEN 'tu_zip'
    END AS zip_source,
    coalesce(bk_state, state, tu_state) AS state,
    coalesce(city, tu_city) AS city,
    bk_gender AS gender
FROM usable
