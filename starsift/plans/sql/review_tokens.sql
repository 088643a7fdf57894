SELECT review_id, coalesce(array_to_string(token_list, ' '), '') AS tokens, len(token_list)::INT AS n_tokens
FROM ${tokenized_reviews}
