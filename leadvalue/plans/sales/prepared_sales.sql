-- Each sale's parsed date with its parts, and its carrier's usual name.
WITH dated AS (
    SELECT *, if(submitted_date >= 10000000, try_strptime(submitted_date::VARCHAR, '%Y%m%d'), NULL)::DATE AS submitted
    FROM synthetic_sales
)
SELECT
    sale_id,
    submitted AS submitted_date,
    (isodow(submitted) - 1)::INTEGER AS interaction_weekday,
    day(submitted)::INTEGER AS interaction_day,
    month(submitted)::INTEGER AS interaction_month,
    year(submitted)::INTEGER AS interaction_year,
    coalesce(
        (SELECT arg_min(descr, sk) FROM dim_codes WHERE dimension = 'carrier_alias' AND code = dated.carrier_hc),
        carrier_hc
    ) AS carrier_hc
FROM dated
