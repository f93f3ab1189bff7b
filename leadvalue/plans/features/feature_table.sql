-- The feature table with the numbers of each family packed into an array.
SELECT
    application_id, owner_email, application_name, policy_id, owner_id, owner_phone, app_zip_code, pol_zip_code,
    parent_application_id,
    [age, interaction_day, interaction_month, interaction_weekday, ma_oep, oep, sep, sk_referral_flag] AS app_numbers,
    bk_product_type, carrier, bk_gender, bk_state, lead_id, first_name, last_name, area_code, age_range,
    list_value(*COLUMNS('^jrn_')) AS jrn_numbers,
    list_value(*COLUMNS('^zcta_(l.*itude|usc_)')) AS zcta_numbers,
    zcta_cms_mapd_mrkt_leader, city, state, fips, county, tu_zip, tu_city, tu_state,
    list_value(*COLUMNS('^tu_(.*_score|demo_[^o])')) AS tu_numbers,
    tu_demo_occupation_first
FROM flat_feature_table
