WITH seen AS (
    SELECT DISTINCT user_id, CAST(date_trunc('month', watch_date) AS DATE) AS month
    FROM watch_history
    WHERE watch_date < TIMESTAMP '2026-01-01'
      AND user_id IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)
      AND movie_id IN (SELECT movie_id FROM movies WHERE movie_id IS NOT NULL)
), began AS (
    SELECT user_id, min(month) AS cohort_month FROM seen GROUP BY user_id
), cohorts AS (
    SELECT cohort_month, count(*) AS cohort_size FROM began GROUP BY cohort_month
), numbers AS (
    SELECT unnest(range(0, 600)) AS month_number
)
SELECT c.cohort_month,
       CAST(n.month_number AS INTEGER) AS month_number,
       c.cohort_size,
       count(s.user_id) AS active_accounts,
       count(s.user_id) / c.cohort_size AS retention
FROM cohorts c
JOIN numbers n ON c.cohort_month + to_months(CAST(n.month_number AS INTEGER)) < DATE '2026-01-01'
LEFT JOIN began b ON b.cohort_month = c.cohort_month
LEFT JOIN seen s ON s.user_id = b.user_id AND s.month = c.cohort_month + to_months(CAST(n.month_number AS INTEGER))
GROUP BY c.cohort_month, n.month_number, c.cohort_size
