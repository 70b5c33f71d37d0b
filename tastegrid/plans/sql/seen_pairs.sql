SELECT DISTINCT user_id, asin FROM cleaned_ratings WHERE user_id IS NOT NULL AND asin IS NOT NULL
