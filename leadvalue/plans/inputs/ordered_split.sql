-- The latest fifth of the sales is held out.
SELECT
    sale_id,
    row_number() OVER (ORDER BY submitted_date NULLS FIRST, sale_id) AS seq_no,
    if(seq_no > count(*) OVER () * 4 // 5, 'test', 'train') AS split
FROM prepared_sales
