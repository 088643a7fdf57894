SELECT * FROM ${model_predictions} WHERE model_id = (SELECT max(model_id) FROM saved_models)
