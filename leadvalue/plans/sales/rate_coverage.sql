-- Priced and unpriced sales per carrier and state.
SELECT
    carrier,
    upper(state) AS state,
    rate_source,
    count(*) AS n_sales,
    count(priced.ltv) AS n_priced,
    count(*) FILTER (rate_source = 'none') AS n_no_rate_row,
    count(*) FILTER (rate_source <> 'none' AND isfinite(duration_in_months) IS NOT TRUE) AS n_no_duration,
    n_sales - n_priced - n_no_rate_row - n_no_duration AS n_null_rate
FROM sales_ltv_by_state priced
JOIN synthetic_sales USING (sale_id)
GROUP BY 1, 2, 3
