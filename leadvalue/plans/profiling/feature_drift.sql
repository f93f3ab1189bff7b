-- The population stability index of each feature and month of submission against the training rows.
WITH baseline AS (
    SELECT * EXCLUDE (row_no, split, ltv) FROM flat_model_input
    WHERE split = 'train' AND row_no IN (SELECT post_raw_row_no FROM flat_training_table WHERE application_id IS NOT NULL)
), incoming AS (
    SELECT
        strftime(try_strptime(if(interaction_day IS NULL, NULL, sk_submitted_date)::VARCHAR, '%Y%m%d'), '%Y-%m') AS month,
        interaction_weekday, interaction_day, interaction_month, oep, ma_oep, sep, area_code, age, age_range,
        COLUMNS('^(jrn_|zcta_cms_|zcta_usc_|tu_[^zcs]|tu_c[or])'), fips, county,
        upper(coalesce(app_zip_code, pol_zip_code, tu_zip)) AS zip, upper(coalesce(bk_state, state, tu_state)) AS state,
        upper(coalesce(city, tu_city)) AS city, upper(bk_gender) AS gender
    FROM flat_feature_table JOIN (SELECT application_id, sk_submitted_date FROM application_extract) USING (application_id)
), cells AS (
    SELECT side, month, feature, x, if(column_type = 'VARCHAR', NULL, try_cast(x AS DOUBLE)) AS number
    FROM (
        SELECT 'baseline' AS side, COLUMNS(*)::VARCHAR FROM baseline
        UNION ALL BY NAME SELECT 'incoming' AS side, COLUMNS(*)::VARCHAR FROM incoming
    ) UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE (side, month))))
    JOIN (DESCRIBE SELECT * FROM baseline) ON column_name = feature
), bins AS (
    SELECT feature, list_transform(range(1, 10), lambda k: sorted[(k * len(sorted) + 9) // 10]) AS cuts, n_baseline
    FROM (
        SELECT feature, list(number ORDER BY number) FILTER (number IS NOT NULL) AS sorted, count(*) AS n_baseline
        FROM cells WHERE side = 'baseline' GROUP BY feature
    )
), binned AS (
    SELECT side, month, feature, n_baseline,
        CASE
            WHEN x IS NULL THEN 'null'
            WHEN number IS NOT NULL THEN len(list_filter(cuts, lambda cut: cut < number))::VARCHAR
            WHEN 100 * count(*) FILTER (side = 'baseline') OVER (PARTITION BY feature, x) >= n_baseline THEN '=' || x
            ELSE 'other'
        END AS bin
    FROM cells JOIN bins USING (feature)
), counts AS (
    SELECT
        months.month, feature, bin, count(*) FILTER (side = 'baseline') / any_value(n_baseline) AS q,
        count(*) FILTER (side = 'incoming' AND binned.month IS NOT DISTINCT FROM months.month) AS n,
        n / sum(n) OVER (PARTITION BY months.month, feature) AS p
    FROM binned, (SELECT DISTINCT month FROM incoming) months
    GROUP BY months.month, feature, bin
)
SELECT
    month AS submitted_month, feature, sum(n)::BIGINT AS n_rows, sum(if(bin = 'null', n, 0))::BIGINT AS n_null,
    sum((greatest(p, 1e-4) - greatest(q, 1e-4)) * ln(greatest(p, 1e-4) / greatest(q, 1e-4))) AS psi
FROM counts
GROUP BY month, feature
