-- Per-title recommendation impressions, clicks, click-through rate and relevance.
WITH u AS (SELECT *, row_number() OVER () AS pos FROM users),
su AS (SELECT * FROM u WHERE user_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY pos) = 1),
m AS (SELECT *, row_number() OVER () AS pos FROM movies),
sm AS (SELECT * FROM m WHERE movie_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY pos) = 1),
sw AS (
  SELECT w.*, CASE WHEN w.watch_duration_minutes IS NOT NULL AND sm.duration_minutes IS NOT NULL
                    AND w.watch_duration_minutes >= 0.9e0 * sm.duration_minutes THEN 1 ELSE 0 END AS completed
  FROM watch_history w JOIN sm ON w.movie_id = sm.movie_id
  WHERE w.user_id IN (SELECT user_id FROM su)
),
agg AS (
  SELECT movie_id, count(*) AS n, sum(CAST(was_clicked AS INTEGER)) AS c, avg(CAST(was_clicked AS INTEGER)) AS r
  FROM recommendation_logs WHERE movie_id IS NOT NULL GROUP BY movie_id
),
base AS (
  SELECT sm.movie_id,
         CAST(coalesce(agg.n, 0) AS BIGINT) AS times_recommended,
         CAST(coalesce(agg.c, 0) AS BIGINT) AS times_clicked,
         CAST(coalesce(agg.r, 0) AS DOUBLE) AS click_through_rate,
         sm.title, sm.genre_primary AS genre
  FROM sm LEFT JOIN agg ON sm.movie_id = agg.movie_id
),
mx AS (SELECT max(times_recommended) AS mt FROM base)
SELECT movie_id, times_recommended, times_clicked, click_through_rate,
       click_through_rate * CASE WHEN mx.mt > 0 THEN times_recommended / mx.mt ELSE 0 END AS recommendation_relevance,
       title, genre
FROM base CROSS JOIN mx
