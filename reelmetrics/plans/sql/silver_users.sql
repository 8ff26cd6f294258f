-- Deduplicated account dimension: first row per user_id in file order.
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
SELECT su.user_id, su.subscription_plan AS subscription_type, COALESCE(
    CASE WHEN regexp_full_match(su.subscription_start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(su.subscription_start_date, '%Y-%m-%d') END,
    CASE WHEN regexp_full_match(su.subscription_start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(su.subscription_start_date, '%Y-%m-%d %H:%M:%S') END,
    CASE WHEN regexp_full_match(su.subscription_start_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(su.subscription_start_date, '%m/%d/%Y') END) AS join_date, upper(su.country) AS country,
       CASE WHEN su.age BETWEEN 13 AND 100 THEN su.age END AS age, su.gender, su.is_active
FROM su
