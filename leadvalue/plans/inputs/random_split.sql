-- The first fifth of the sales in hash order is held out.
SELECT
    sale_id,
    if(row_number() OVER (ORDER BY md5('42:' || sale_id), sale_id) <= (count(*) OVER () + 4) // 5, 'test', 'train') AS split
FROM synthetic_sales
