WITH seen AS (
    SELECT DISTINCT user_id, CAST(date_trunc('month', watch_date) AS DATE) AS month
    FROM watch_history
    WHERE watch_date < TIMESTAMP '2026-01-01'
      AND user_id IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)
      AND movie_id IN (SELECT movie_id FROM movies WHERE movie_id IS NOT NULL)
)
SELECT month,
       count(*) AS active_accounts,
       count(*) FILTER (NOT EXISTS (SELECT 1 FROM seen e WHERE e.user_id = s.user_id AND e.month < s.month)) AS new_accounts,
       count(*) FILTER (EXISTS (SELECT 1 FROM seen e WHERE e.user_id = s.user_id AND e.month < s.month)) AS returning_accounts
FROM seen s
GROUP BY month
