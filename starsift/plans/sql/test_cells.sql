SELECT user_id, item_id, rating FROM ${rating_matrix} WHERE split = 'test'
