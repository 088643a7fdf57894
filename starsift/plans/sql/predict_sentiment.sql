SELECT review_id, probability, prediction FROM ${live_predictions}
