SELECT sentiment, row_number() OVER (PARTITION BY sentiment ORDER BY review_id)::INT AS position,
       review_id, item_id, user_id, rating, full_text, clean_text
FROM ${cleaned_texts}
WHERE sentiment IS NOT NULL
QUALIFY position <= 5
