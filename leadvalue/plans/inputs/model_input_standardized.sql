-- The model input with numbers standardized on the training rows.
SELECT * EXCLUDE (scaling) FROM scaled_model_input WHERE scaling = 'standardize'
