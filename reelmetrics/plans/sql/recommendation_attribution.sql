WITH shown AS (
    SELECT DISTINCT ON (recommendation_id) * FROM recommendation_logs
), watched AS (
    SELECT DISTINCT ON (session_id) * FROM watch_history WHERE watch_date < TIMESTAMP '2026-01-01'
), credited AS (
    SELECT w.session_id, w.watch_duration_minutes,
           arg_max(r.recommendation_id, (r.recommendation_date, r.recommendation_id)) AS recommendation_id
    FROM watched w
    JOIN shown r ON r.user_id = w.user_id AND r.movie_id = w.movie_id AND r.recommendation_date <= w.watch_date
    GROUP BY ALL
), followed AS (
    SELECT recommendation_id, count(*) AS sessions, sum(watch_duration_minutes) AS minutes FROM credited GROUP BY recommendation_id
)
SELECT algorithm_version,
       count(*) AS impressions,
       count(*) FILTER (was_clicked) AS clicks,
       CAST(coalesce(sum(sessions), 0) AS BIGINT) AS credited_sessions,
       coalesce(sum(minutes), 0) AS credited_minutes,
       count(sessions) / count(*) AS watched_share
FROM shown LEFT JOIN followed USING (recommendation_id)
GROUP BY algorithm_version
