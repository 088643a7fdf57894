SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY round(similarity, 6) DESC, neighbour_id)::INT AS rank,
       neighbour_id, similarity
FROM ${user_similarity}
WHERE user_id <> neighbour_id
QUALIFY rank <= 10
