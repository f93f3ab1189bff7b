-- What sales are worth by carrier and age band.
SELECT
    carrier,
    CASE
        WHEN age IS NULL OR age < 0 THEN 'Undefined' WHEN age < 65 THEN 'Less than 65'
        WHEN age < 75 THEN '65 to 75' WHEN age < 85 THEN '75 to 85' ELSE 'More than 85'
    END AS age_range,
    count(*) AS n_sales,
    count(*) FILTER (rate_source = 'state') AS n_state_rate,
    count(priced.ltv) AS n_priced,
    sum(priced.ltv) AS total_ltv,
    avg(priced.ltv) AS mean_ltv
FROM sales_ltv_by_state priced
JOIN synthetic_sales USING (sale_id)
GROUP BY ALL
