-- The model input with numbers scaled to the range of the training rows.
SELECT * EXCLUDE (scaling) FROM scaled_model_input WHERE scaling = 'min_max'
