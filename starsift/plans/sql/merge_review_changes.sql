WITH winners AS (
    SELECT *
    FROM review_changes
    WHERE op = 'delete' OR (op IN ('insert', 'update') AND item_id IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT review_id, item_id, item_name, user_id, rating, title, text, sentiment, change_id AS last_change_id
FROM winners
WHERE op <> 'delete'
UNION ALL
SELECT review_id, item_id, item_name, user_id, rating, title, text, sentiment, NULL
FROM reviews ANTI JOIN winners USING (review_id)
