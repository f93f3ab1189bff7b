-- Each sale's commission from its carrier's only row on the flat sheet.
WITH rated AS (
    SELECT
        s.sale_id, p.carrier_hc AS carrier, s.duration_in_months AS d,
        count(r.schedule) AS rate_rows, any_value(r.year1_commission_new) AS y1, any_value(r.year2_commission) AS y2
    FROM synthetic_sales s
    JOIN prepared_sales p USING (sale_id)
    LEFT JOIN commission_rates r ON r.schedule = 'flat' AND r.carrier = p.carrier_hc
    GROUP BY ALL
),
valued AS (SELECT *, if(d <= 12, d * (y1 / 12), y1 + (d - 12) * (y2 / 12)) AS amount FROM rated)
SELECT sale_id, carrier, rate_rows, if(rate_rows = 1 AND isfinite(amount), amount, NULL) AS ltv
FROM valued
