-- Every label with its application's features and the four united columns.
SELECT
    * EXCLUDE (app_zip_code, pol_zip_code, tu_zip, bk_state, state, tu_state, city, tu_city, bk_gender)
      RENAME (post_raw_ltv_calculated AS ltv),
    upper(coalesce(app_zip_code, pol_zip_code, tu_zip)) AS zip,
    upper(coalesce(bk_state, state, tu_state)) AS state,
    upper(coalesce(city, tu_city)) AS city,
    upper(bk_gender) AS gender
FROM flat_feature_table
RIGHT JOIN label_table ON application_id = post_raw_application_id
