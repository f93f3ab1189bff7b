-- Every carrier spelling in the sales with its cleaned name.
SELECT
    s.carrier_hc AS raw_name,
    p.carrier_hc AS carrier,
    s.carrier_hc IS DISTINCT FROM p.carrier_hc AS is_alias,
    count(*) AS n_sales
FROM synthetic_sales s
JOIN prepared_sales p USING (sale_id)
GROUP BY ALL
