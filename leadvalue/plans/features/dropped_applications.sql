-- The applications that the extract lacks, with every reason that applies.
SELECT DISTINCT
    application_id,
    NOT EXISTS (FROM dim_codes WHERE dimension = 'product' AND sk = sk_product) AS no_product,
    EXISTS (
        FROM dim_codes
        WHERE dimension = 'product' AND sk = sk_product AND coalesce(code, '') NOT IN ('1048', '1019', '1020', '1052')
    ) AS other_product,
    NOT EXISTS (FROM dim_codes WHERE dimension = 'carrier' AND sk = sk_carrier) AS no_carrier,
    NOT EXISTS (FROM dim_codes WHERE dimension = 'gender' AND sk = sk_owner_gender) AS no_gender,
    NOT EXISTS (FROM dim_codes WHERE dimension = 'state' AND sk = sk_state) AS no_state
FROM applications
WHERE application_id NOT IN (SELECT application_id FROM application_extract)
