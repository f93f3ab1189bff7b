-- The sales that have a flat price, without the unwanted columns.
SELECT sale_id, split, age, gender, state, if(isfinite(zcta), zcta, NULL) AS zcta, COLUMNS('^usc_'), priced.ltv
FROM split_sales
JOIN sales_ltv_flat priced USING (sale_id)
WHERE priced.ltv IS NOT NULL
