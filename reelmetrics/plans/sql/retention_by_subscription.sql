-- Mean retention score and account count per plan.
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
  SELECT user_id, min(watch_date) AS fw, max(watch_date) AS lw, count(*) AS n
  FROM sw WHERE watch_date IS NOT NULL GROUP BY user_id
),
base AS (
  SELECT su.user_id, agg.fw AS first_watch, agg.lw AS last_watch,
         CAST(coalesce(floor(date_diff('microsecond', COALESCE(
    CASE WHEN regexp_full_match(su.subscription_start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(su.subscription_start_date, '%Y-%m-%d') END,
    CASE WHEN regexp_full_match(su.subscription_start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(su.subscription_start_date, '%Y-%m-%d %H:%M:%S') END,
    CASE WHEN regexp_full_match(su.subscription_start_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(su.subscription_start_date, '%m/%d/%Y') END), agg.fw) / 86400e6), 0) AS DOUBLE) AS days_to_first_watch,
         CAST(coalesce(floor(date_diff('microsecond', agg.fw, agg.lw) / 86400e6), 0) AS DOUBLE) AS days_between_watches,
         CAST(coalesce(agg.n, 0) AS DOUBLE) AS total_watches,
         floor(date_diff('microsecond', agg.lw, TIMESTAMP '2026-01-01 00:00:00') / 86400e6) AS days_ago,
         coalesce(su.subscription_plan, 'unknown') AS subscription_type,
         COALESCE(
    CASE WHEN regexp_full_match(su.subscription_start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(su.subscription_start_date, '%Y-%m-%d') END,
    CASE WHEN regexp_full_match(su.subscription_start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(su.subscription_start_date, '%Y-%m-%d %H:%M:%S') END,
    CASE WHEN regexp_full_match(su.subscription_start_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(su.subscription_start_date, '%m/%d/%Y') END) AS join_date
  FROM su LEFT JOIN agg ON su.user_id = agg.user_id
),
freq AS (
  SELECT *, CASE WHEN days_between_watches <> 0 THEN total_watches * 30 / days_between_watches ELSE 0 END AS watch_frequency
  FROM base
),
mx AS (SELECT max(days_ago) AS ma, max(watch_frequency) AS mf, max(days_between_watches) AS ms FROM freq),
scored AS (
  SELECT freq.*,
         0.4e0 * CASE WHEN last_watch IS NOT NULL AND mx.ma > 0 THEN 1 - days_ago / mx.ma ELSE 0 END
       + 0.3e0 * CASE WHEN mx.mf > 0 THEN watch_frequency / mx.mf ELSE 0 END
       + 0.3e0 * CASE WHEN mx.ms > 0 THEN days_between_watches / mx.ms ELSE 0 END AS raw_score
  FROM freq CROSS JOIN mx
)
SELECT user_id, first_watch, last_watch, days_to_first_watch, days_between_watches, CAST(watch_frequency AS DOUBLE) AS watch_frequency,
       coalesce(last_watch IS NOT NULL AND days_ago <= 30, false) AS is_active,
       subscription_type, join_date, total_watches,
       CASE WHEN raw_score < 0 THEN 0e0 WHEN raw_score > 1 THEN 1e0 ELSE raw_score END AS retention_score
FROM scored
)
SELECT subscription_type, avg(retention_score) AS avg_retention_score, CAST(count(*) AS BIGINT) AS user_count FROM k GROUP BY subscription_type
