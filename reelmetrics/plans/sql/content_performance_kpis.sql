-- Per-title content performance KPIs: viewing, completion and ratings.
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
  SELECT movie_id, count(*) AS n, sum(watch_duration_minutes) AS tot, avg(watch_duration_minutes) AS av,
         sum(completed) AS comp, avg(completed) AS rate
  FROM sw GROUP BY movie_id
),
rv AS (SELECT movie_id, count(CASE WHEN isnan(rating) THEN NULL ELSE rating END) AS nr, avg(CASE WHEN isnan(rating) THEN NULL ELSE rating END) AS ar FROM reviews WHERE movie_id IS NOT NULL GROUP BY movie_id),
base AS (
  SELECT sm.movie_id,
         CAST(coalesce(agg.n, 0) AS BIGINT) AS total_watches,
         CAST(coalesce(agg.tot, 0) AS DOUBLE) AS total_duration,
         CAST(coalesce(agg.av, 0) AS DOUBLE) AS avg_duration,
         CAST(coalesce(agg.comp, 0) AS BIGINT) AS completed_watches,
         CAST(coalesce(agg.rate, 0) AS DOUBLE) AS completion_rate,
         CAST(coalesce(rv.nr, 0) AS BIGINT) AS total_reviews,
         CAST(coalesce(rv.ar, 0) AS DOUBLE) AS avg_rating,
         sm.title, sm.genre_primary AS genre, sm.release_year
  FROM sm LEFT JOIN agg ON sm.movie_id = agg.movie_id LEFT JOIN rv ON sm.movie_id = rv.movie_id
),
mx AS (SELECT max(total_watches) AS mw, max(avg_rating) AS mr FROM base)
SELECT base.*,
       0.3e0 * CASE WHEN mx.mw > 0 THEN total_watches / mx.mw ELSE 0 END
     + 0.4e0 * completion_rate
     + 0.3e0 * CASE WHEN mx.mr > 0 THEN avg_rating / mx.mr ELSE 0 END AS engagement_score
FROM base CROSS JOIN mx
