-- Fact rows whose user or movie reference has no parent row, per declared reference.
WITH refs AS (
  SELECT 'watch_history' AS source, 'user_id' AS column_name, 'users' AS parent_table,
         count(*) FILTER (WHERE f.user_id IS NOT NULL AND f.user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)) AS orphan_rows,
         count(*) FILTER (WHERE f.user_id IS NULL) AS null_keys FROM watch_history f
  UNION ALL
  SELECT 'watch_history', 'movie_id', 'movies',
         count(*) FILTER (WHERE f.movie_id IS NOT NULL AND f.movie_id NOT IN (SELECT movie_id FROM movies WHERE movie_id IS NOT NULL)),
         count(*) FILTER (WHERE f.movie_id IS NULL) FROM watch_history f
  UNION ALL
  SELECT 'reviews', 'user_id', 'users',
         count(*) FILTER (WHERE f.user_id IS NOT NULL AND f.user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)),
         count(*) FILTER (WHERE f.user_id IS NULL) FROM reviews f
  UNION ALL
  SELECT 'reviews', 'movie_id', 'movies',
         count(*) FILTER (WHERE f.movie_id IS NOT NULL AND f.movie_id NOT IN (SELECT movie_id FROM movies WHERE movie_id IS NOT NULL)),
         count(*) FILTER (WHERE f.movie_id IS NULL) FROM reviews f
  UNION ALL
  SELECT 'recommendation_logs', 'user_id', 'users',
         count(*) FILTER (WHERE f.user_id IS NOT NULL AND f.user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)),
         count(*) FILTER (WHERE f.user_id IS NULL) FROM recommendation_logs f
  UNION ALL
  SELECT 'recommendation_logs', 'movie_id', 'movies',
         count(*) FILTER (WHERE f.movie_id IS NOT NULL AND f.movie_id NOT IN (SELECT movie_id FROM movies WHERE movie_id IS NOT NULL)),
         count(*) FILTER (WHERE f.movie_id IS NULL) FROM recommendation_logs f
  UNION ALL
  SELECT 'search_logs', 'user_id', 'users',
         count(*) FILTER (WHERE f.user_id IS NOT NULL AND f.user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)),
         count(*) FILTER (WHERE f.user_id IS NULL) FROM search_logs f
)
SELECT source, column_name, parent_table, CAST(orphan_rows AS BIGINT) AS orphan_rows, CAST(null_keys AS BIGINT) AS null_keys FROM refs
