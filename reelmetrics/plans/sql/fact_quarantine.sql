WITH checked AS (
    SELECT 'watch_history' AS source, session_id AS row_id, unnest([
        {'column_name': 'user_id', 'reason': CASE WHEN user_id IS NULL THEN 'missing' WHEN user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL) THEN 'orphan' END},
        {'column_name': 'movie_id', 'reason': CASE WHEN movie_id IS NULL THEN 'missing' WHEN movie_id NOT IN (SELECT movie_id FROM movies WHERE movie_id IS NOT NULL) THEN 'orphan' END},
        {'column_name': 'watch_date', 'reason': CASE WHEN watch_date IS NULL THEN 'missing' END}], recursive := true)
    FROM watch_history
    UNION ALL
    SELECT 'reviews', review_id, unnest([
        {'column_name': 'user_id', 'reason': CASE WHEN user_id IS NULL THEN 'missing' WHEN user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL) THEN 'orphan' END},
        {'column_name': 'movie_id', 'reason': CASE WHEN movie_id IS NULL THEN 'missing' WHEN movie_id NOT IN (SELECT movie_id FROM movies WHERE movie_id IS NOT NULL) THEN 'orphan' END},
        {'column_name': 'rating', 'reason': CASE WHEN rating IS NULL OR isnan(rating) THEN 'missing' END},
        {'column_name': 'review_date', 'reason': CASE
            WHEN review_date IS NULL THEN 'missing'
            WHEN NOT regexp_full_match(review_date, '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?|\d\d/\d\d/\d{4}') THEN 'invalid'
            WHEN coalesce(try_cast(review_date AS TIMESTAMP), try_strptime(review_date, '%m/%d/%Y')) IS NULL THEN 'invalid' END}], recursive := true)
    FROM reviews
    UNION ALL
    SELECT 'search_logs', search_id, unnest([
        {'column_name': 'user_id', 'reason': CASE WHEN user_id IS NULL THEN 'missing' WHEN user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL) THEN 'orphan' END},
        {'column_name': 'search_query', 'reason': CASE WHEN search_query IS NULL THEN 'missing' END},
        {'column_name': 'search_date', 'reason': CASE WHEN search_date IS NULL THEN 'missing' END}], recursive := true)
    FROM search_logs
    UNION ALL
    SELECT 'recommendation_logs', recommendation_id, unnest([
        {'column_name': 'user_id', 'reason': CASE WHEN user_id IS NULL THEN 'missing' WHEN user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL) THEN 'orphan' END},
        {'column_name': 'movie_id', 'reason': CASE WHEN movie_id IS NULL THEN 'missing' WHEN movie_id NOT IN (SELECT movie_id FROM movies WHERE movie_id IS NOT NULL) THEN 'orphan' END},
        {'column_name': 'recommendation_date', 'reason': CASE WHEN recommendation_date IS NULL THEN 'missing' END}], recursive := true)
    FROM recommendation_logs
)
SELECT DISTINCT source, row_id, column_name, reason FROM checked WHERE reason IS NOT NULL
