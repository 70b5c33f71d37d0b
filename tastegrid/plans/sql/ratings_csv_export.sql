SELECT user_id, product_id, rating FROM ratings
