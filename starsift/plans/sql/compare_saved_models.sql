SELECT *, row_number() OVER (ORDER BY minority_recall DESC, model_id DESC)::INT AS rank
FROM (
    SELECT model_id, model_name,
           coalesce(avg((label = prediction)::INT), 0) AS accuracy,
           coalesce(avg(label) FILTER (prediction = 1), 0) AS "precision",
           coalesce(avg(prediction) FILTER (label = 1), 0) AS recall,
           coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1,
           if(avg(label) < 0.5, recall, coalesce(avg(1 - prediction) FILTER (label = 0), 0)) AS minority_recall
    FROM saved_models LEFT JOIN ${model_predictions} USING (model_id)
    GROUP BY model_id, model_name
)
