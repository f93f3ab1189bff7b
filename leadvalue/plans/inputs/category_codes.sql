-- Each sale's categories as their places among the values of the training rows.
WITH cells AS (
    UNPIVOT (SELECT sale_id, split, coalesce(COLUMNS('^(?:state|carrier_hc|contract_hc|type_hc)$'), 'N/A') AS '\0' FROM split_sales)
    ON state, carrier_hc, contract_hc, type_hc INTO NAME column_name VALUE level
),
levels AS (
    SELECT column_name, level, row_number() OVER (PARTITION BY column_name ORDER BY level) - 1 AS place
    FROM (SELECT DISTINCT column_name, level FROM cells WHERE split = 'train')
),
coded AS (
    SELECT *, coalesce(place, (SELECT count(*) FROM levels l WHERE l.column_name = cells.column_name))::INTEGER AS code
    FROM cells LEFT JOIN levels USING (column_name, level)
)
SELECT
    sale_id, split,
    any_value(code) FILTER (column_name = 'state') AS state_code,
    any_value(code) FILTER (column_name = 'carrier_hc') AS carrier_hc_code,
    any_value(code) FILTER (column_name = 'contract_hc') AS contract_hc_code,
    any_value(code) FILTER (column_name = 'type_hc') AS type_hc_code
FROM coded
GROUP BY sale_id, split
