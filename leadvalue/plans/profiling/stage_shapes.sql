-- Rows and columns after each stage.
SELECT 'applications' AS stage, count(*) AS n_rows, 16 AS n_columns FROM applications
UNION ALL SELECT 'application_extract', count(*), 18 FROM application_extract
UNION ALL SELECT 'application_features', count(*), 26 FROM application_features
UNION ALL SELECT 'audit_features', count(*), 31 FROM audit_features
UNION ALL SELECT 'zcta_features', count(*), 20 FROM zcta_features
UNION ALL SELECT 'county_features', count(*), 5 FROM county_features
UNION ALL SELECT 'bureau_features', count(*), 20 FROM bureau_features
UNION ALL SELECT 'feature_table', count(*), 96 FROM flat_feature_table
UNION ALL SELECT 'label_table', count(*), 6 FROM label_table
UNION ALL SELECT 'training_table', count(*), 97 FROM flat_training_table
UNION ALL SELECT 'train', count(*), 77 FROM flat_model_input WHERE split = 'train'
UNION ALL SELECT 'test', count(*), 77 FROM flat_model_input WHERE split = 'test'
