-- Every application beside its matching row of each feed, keys included.
SELECT *
FROM (SELECT * REPLACE (lower(first_name) AS first_name, lower(last_name) AS last_name) FROM application_features)
LEFT JOIN audit_features ON jrn_lead_id = lead_id
LEFT JOIN zcta_features ON zcta_zcta = app_zip_code
LEFT JOIN county_features ON zcta = app_zip_code
LEFT JOIN bureau_features ON tu_phone_number = owner_phone AND tu_first_name = first_name AND tu_last_name = last_name
