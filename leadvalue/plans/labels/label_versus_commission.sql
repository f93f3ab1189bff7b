-- Each carrier's delivered labels beside what its rates by state would pay for the predicted duration.
WITH rated AS (
    SELECT a.carrier, age, post_raw_ltv_calculated AS label, post_raw_model_predicted_duration AS d, r.* EXCLUDE (carrier)
    FROM label_table
    JOIN application_features a ON application_id = post_raw_application_id
    LEFT JOIN (SELECT code, arg_min(descr, sk) AS usual FROM dim_codes WHERE dimension = 'carrier_alias' GROUP BY code)
        ON code = a.carrier
    JOIN rate_card r ON r.carrier = coalesce(usual, a.carrier) AND r.state IN (upper(bk_state), 'National')
    QUALIFY row_number() OVER (PARTITION BY post_raw_row_no ORDER BY r.state = 'National') = 1
),
priced AS (
    SELECT
        carrier, label,
        if(age < 65, year1_commission_new, year1_replacement_commission) AS y1,
        if(d <= 12, d * (y1 / 12), y1 + (d - 12) * (year2_commission / 12)) AS commission
    FROM rated
)
SELECT
    carrier, count(*) AS n_labels, avg(label) AS mean_label, avg(commission) AS mean_commission,
    avg(abs(label - commission)) AS mean_abs_gap
FROM priced
WHERE label IS NOT NULL AND commission IS NOT NULL
GROUP BY carrier
