-- Monthly account snapshots: every snapshot is compared with every session of the account.
WITH sessions AS (
    SELECT session_id, any_value(user_id) AS user_id, any_value(movie_id) AS movie_id, any_value(watch_date) AS watch_date,
           any_value(CASE WHEN NOT isnan(watch_duration_minutes) THEN watch_duration_minutes END) AS minutes
    FROM watch_history
    WHERE watch_date < TIMESTAMP '2026-01-01' AND user_id IN (SELECT user_id FROM users) AND movie_id IN (SELECT movie_id FROM movies)
    GROUP BY session_id
),
snapshots AS (
    SELECT unnest(generate_series(TIMESTAMP '2024-02-01', TIMESTAMP '2025-12-01', INTERVAL 1 MONTH)) AS moment
),
met AS (
    SELECT *, watch_date < moment AS earlier, watch_date < moment AND watch_date >= moment - INTERVAL 30 DAY AS recent,
           watch_date >= moment AND watch_date < moment + INTERVAL 30 DAY AS ahead
    FROM snapshots CROSS JOIN sessions
)
SELECT CAST(moment AS DATE) AS snapshot_date, user_id,
       count(*) FILTER (WHERE earlier) AS sessions_total,
       CAST(floor((epoch_us(moment) - epoch_us(max(watch_date) FILTER (WHERE earlier))) / 86400000000) AS INTEGER) AS days_since_last,
       count(*) FILTER (WHERE recent) AS sessions_30d,
       count(DISTINCT movie_id) FILTER (WHERE recent) AS titles_30d,
       coalesce(sum(minutes) FILTER (WHERE recent), 0.0) AS minutes_30d,
       bool_or(ahead) AS watched_next
FROM met
GROUP BY moment, user_id
HAVING count(*) FILTER (WHERE earlier) > 0
