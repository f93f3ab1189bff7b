-- The labelled rows with their side and features, as they are saved.
SELECT
    post_raw_row_no AS row_no,
    if(('0x' || md5('42:' || post_raw_row_no)[:8])::BIGINT / 2 ** 32 < 0.2, 'test', 'train') AS split,
    interaction_weekday, interaction_day, interaction_month, oep, ma_oep, sep, area_code, age, age_range,
    COLUMNS('^(jrn_|zcta_cms_|zcta_usc_|tu_)'), fips, county, zip, state, city, gender, ltv
FROM flat_training_table
WHERE ltv IS NOT NULL
