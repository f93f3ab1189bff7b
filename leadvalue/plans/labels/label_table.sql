-- The label rows with parsed amounts; of equal rows, the last.
WITH parsed AS (
    SELECT *,
        trim(replace(replace(ltv_calculated, '$', ''), ',', ''), ' ') AS digits,
        if(regexp_full_match(digits, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'), try_cast(digits AS DOUBLE), NULL) AS amount
    FROM ltv_labels
)
SELECT
    max(row_no) AS post_raw_row_no,
    application_id AS post_raw_application_id,
    policy_id AS post_raw_policy_id,
    medicare_number AS post_raw_medicare_number,
    if(isfinite(model_predicted_duration), model_predicted_duration, NULL) AS post_raw_model_predicted_duration,
    if(isfinite(amount), amount, NULL) AS post_raw_ltv_calculated
FROM parsed
GROUP BY ALL
