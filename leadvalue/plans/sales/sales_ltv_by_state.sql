-- Each sale's commission from its carrier's row for the state, or else its national row.
WITH rated AS (
    SELECT
        s.sale_id,
        p.carrier_hc AS carrier,
        if(s.age < 65, 'new', 'repl') AS customer_type,
        CASE WHEN r.state IS NULL THEN 'none' WHEN r.state = 'National' THEN 'national' ELSE 'state' END AS rate_source,
        if(isfinite(s.duration_in_months), s.duration_in_months, NULL) AS d,
        if(s.age < 65, r.year1_commission_new, r.year1_replacement_commission) AS y1,
        r.year2_commission AS y2
    FROM synthetic_sales s
    JOIN prepared_sales p USING (sale_id)
    LEFT JOIN rate_card r ON r.carrier = p.carrier_hc AND r.state IN (upper(s.state), 'National')
    QUALIFY row_number() OVER (PARTITION BY s.sale_id ORDER BY r.state = 'National') = 1
)
SELECT sale_id, carrier, customer_type, rate_source, if(d <= 12, d * (y1 / 12), y1 + (d - 12) * (y2 / 12)) AS ltv
FROM rated
