-- Real lifetime value per lead seller and enrollment period.
SELECT
    lead_source,
    CASE 1 WHEN oep THEN 'oep' WHEN ma_oep THEN 'ma_oep' WHEN sep THEN 'sep' ELSE 'none' END AS enrollment_period,
    count(*) AS n_labels,
    count(DISTINCT application_id) AS n_applications,
    avg(post_raw_ltv_calculated) AS mean_ltv,
    median(post_raw_ltv_calculated) AS median_ltv
FROM label_table
JOIN application_features ON application_id = post_raw_application_id
LEFT JOIN (SELECT DISTINCT * FROM leads) ON leadid = lead_id
WHERE post_raw_ltv_calculated IS NOT NULL
GROUP BY ALL
