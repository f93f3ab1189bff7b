-- How often each value of each text feature occurs.
SELECT
    column_name, category, count(*) AS n_rows,
    row_number() OVER (PARTITION BY column_name ORDER BY n_rows DESC, category) AS rank_no
FROM flat_model_input
UNPIVOT (category FOR column_name IN (
    area_code, age_range, zcta_cms_mapd_mrkt_leader, fips, county, tu_demo_occupation_first, zip, state, city, gender
))
GROUP BY column_name, category
