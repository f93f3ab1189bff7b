-- The real labels in 50 equal bins.
WITH amounts AS (
    SELECT post_raw_ltv_calculated AS x, min(x) OVER () AS lo, max(x) OVER () AS hi
    FROM label_table
    WHERE x IS NOT NULL
),
bins AS (SELECT unnest(range(50))::INTEGER AS bin_no, lo, hi FROM (SELECT DISTINCT lo, hi FROM amounts))
SELECT
    bin_no,
    lo + bin_no * (hi - lo) / 50 AS bin_low,
    lo + (bin_no + 1) * (hi - lo) / 50 AS bin_high,
    (SELECT count(*) FROM amounts WHERE if(hi = lo, 0, least(49, floor((x - lo) * 50 / (hi - lo)))) = bin_no) AS n_rows
FROM bins
