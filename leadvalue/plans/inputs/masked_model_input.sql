-- Each model input row without audit data, without bureau data and without both.
SELECT * REPLACE (
    list_transform(jrn_numbers, lambda x: if(variant = 'no_bureau', x, NULL)) AS jrn_numbers,
    list_transform(tu_numbers, lambda x: if(variant = 'no_audit', x, NULL)) AS tu_numbers,
    if(variant = 'no_audit', tu_demo_occupation_first, NULL) AS tu_demo_occupation_first
)
FROM (SELECT unnest(['no_audit', 'no_bureau', 'neither']) AS variant, * FROM model_input)
