-- The gap between the two prices of the sales that have both.
SELECT
    s.carrier,
    s.customer_type,
    count(*) AS n_sales,
    sum(f.ltv) AS total_flat,
    sum(s.ltv) AS total_by_state,
    avg(abs(f.ltv - s.ltv)) AS mean_abs_gap,
    max(abs(f.ltv - s.ltv)) AS max_abs_gap
FROM sales_ltv_by_state s
JOIN sales_ltv_flat f USING (sale_id)
WHERE s.ltv IS NOT NULL AND f.ltv IS NOT NULL
GROUP BY ALL
