WITH train AS ${train_cells}
SELECT user_id,
       max(if(place = 1, rating, 0)) AS item_1, max(if(place = 2, rating, 0)) AS item_2,
       max(if(place = 3, rating, 0)) AS item_3, max(if(place = 4, rating, 0)) AS item_4,
       max(if(place = 5, rating, 0)) AS item_5, max(if(place = 6, rating, 0)) AS item_6,
       max(if(place = 7, rating, 0)) AS item_7, max(if(place = 8, rating, 0)) AS item_8,
       max(if(place = 9, rating, 0)) AS item_9, max(if(place = 10, rating, 0)) AS item_10
FROM train
JOIN (SELECT item_id, row_number() OVER (ORDER BY count(*) DESC, item_id) AS place FROM train GROUP BY item_id)
    USING (item_id)
GROUP BY user_id
