-- Per month of submission, how many in-scope applications have a field that yields no feature or match.
SELECT
    date_trunc('month', try_strptime(if(interaction_day IS NULL, NULL, sk_submitted_date)::VARCHAR, '%Y%m%d'))::DATE
        AS submitted_month,
    count(*) AS n_applications,
    count(*) FILTER (age < 0) AS n_undefined_age,
    count(*) FILTER (f.owner_phone IS NULL OR NOT regexp_full_match(f.owner_phone, '[2-9][0-9]{9}')) AS n_bad_phone,
    count(*) FILTER (NOT regexp_full_match(f.app_zip_code, '[0-9]{5}')) AS n_bad_zip,
    count(*) FILTER (owner_name IS NULL OR first_name IN ('', owner_name) OR last_name = '') AS n_bad_name,
    count(*) FILTER (f.lead_id IS NULL) AS n_no_lead
FROM application_features f
JOIN application_extract USING (application_id)
GROUP BY 1
