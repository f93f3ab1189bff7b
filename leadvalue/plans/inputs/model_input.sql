-- The model input with the numbers of each feed packed into an array.
SELECT
    row_no, split, interaction_weekday, interaction_day, interaction_month, oep, ma_oep, sep, area_code, age, age_range,
    list_value(*COLUMNS('^jrn_')) AS jrn_numbers,
    zcta_cms_mapd_mrkt_leader,
    list_value(*COLUMNS('^zcta_usc_')) AS zcta_numbers,
    fips, county,
    list_value(*COLUMNS('^tu_(.*_score|demo_[^o])')) AS tu_numbers,
    tu_demo_occupation_first, zip, state, city, gender, ltv
FROM flat_model_input
