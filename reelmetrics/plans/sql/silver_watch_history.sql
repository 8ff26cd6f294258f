-- Viewing rows with a known account and title, with the completion flag.
WITH u AS (SELECT *, row_number() OVER () AS pos FROM users),
su AS (SELECT * FROM u WHERE user_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY pos) = 1),
m AS (SELECT *, row_number() OVER () AS pos FROM movies),
sm AS (SELECT * FROM m WHERE movie_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY pos) = 1),
sw AS (
  SELECT w.*, CASE WHEN w.watch_duration_minutes IS NOT NULL AND sm.duration_minutes IS NOT NULL
                    AND w.watch_duration_minutes >= 0.9e0 * sm.duration_minutes THEN 1 ELSE 0 END AS completed
  FROM watch_history w JOIN sm ON w.movie_id = sm.movie_id
  WHERE w.user_id IN (SELECT user_id FROM su)
)
SELECT session_id, user_id, movie_id, watch_date, watch_duration_minutes AS watch_duration, completed FROM sw
