-- One-row summary of the user engagement KPI table.
WITH k AS (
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
  SELECT user_id, count(*) AS n, sum(watch_duration_minutes) AS tot, avg(watch_duration_minutes) AS av, sum(completed) AS comp
  FROM sw GROUP BY user_id
),
base AS (
  SELECT su.user_id,
         CAST(coalesce(agg.n, 0) AS BIGINT) AS total_watches,
         CAST(coalesce(agg.tot, 0) AS DOUBLE) AS total_duration,
         CAST(coalesce(agg.av, 0) AS DOUBLE) AS avg_duration,
         CAST(coalesce(agg.comp, 0) AS BIGINT) AS completed_watches,
         upper(su.country) AS country,
         CASE WHEN su.age BETWEEN 13 AND 100 THEN su.age END AS age,
         su.subscription_plan AS subscription_type
  FROM su LEFT JOIN agg ON su.user_id = agg.user_id
),
mx AS (SELECT max(total_watches) AS mw, max(avg_duration) AS md FROM base)
SELECT base.*,
       0.3e0 * CASE WHEN mx.mw > 0 THEN total_watches / mx.mw ELSE 0 END
     + 0.4e0 * completed_watches / greatest(total_watches, 1)
     + 0.3e0 * CASE WHEN mx.md > 0 THEN avg_duration / mx.md ELSE 0 END AS engagement_score
FROM base CROSS JOIN mx
)
SELECT CAST(count(*) AS BIGINT) AS total_users, avg(engagement_score) AS avg_engagement_score,
       CAST(count(*) FILTER (WHERE engagement_score > 0.7e0) AS BIGINT) AS highly_engaged_users,
       avg(total_watches) AS avg_watches_per_user FROM k
