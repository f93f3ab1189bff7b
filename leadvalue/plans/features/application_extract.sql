-- One raw row per application for a wanted product whose four codes resolve.
SELECT
    a.application_id, a.owner_email, a.application_name, a.policy_id, a.owner_id, a.owner_phone,
    a.sk_submitted_date, a.owner_name, a.sk_date_of_birth,
    a.zip_code AS app_zip_code,
    (SELECT arg_min(v.zip_code, v.sk_policy) FROM policy_versions v WHERE v.policy_id = a.policy_id) AS pol_zip_code,
    a.parent_application_id, a.sk_referral_flag,
    p.descr AS bk_product_type, c.descr AS carrier, g.descr AS bk_gender, s.descr AS bk_state,
    (SELECT arg_min(r.lead_id, r.call_id) FROM call_records r WHERE r.application_id = a.parent_application_id) AS lead_id
FROM (SELECT DISTINCT * FROM applications) a
JOIN dim_codes p ON p.dimension = 'product' AND p.sk = a.sk_product
JOIN dim_codes c ON c.dimension = 'carrier' AND c.sk = a.sk_carrier
JOIN dim_codes g ON g.dimension = 'gender' AND g.sk = a.sk_owner_gender
JOIN dim_codes s ON s.dimension = 'state' AND s.sk = a.sk_state
WHERE p.code IN ('1048', '1019', '1020', '1052')
