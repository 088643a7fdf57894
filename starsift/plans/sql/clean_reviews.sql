SELECT review_id, item_id, full_text, clean_text, label, n_words FROM ${cleaned_texts} WHERE sentiment IS NOT NULL
