WITH members AS (
    SELECT user_id, month, min(month) OVER (PARTITION BY user_id) AS cohort_month FROM dated_reviews
), cohorts AS (
    SELECT cohort_month, count(DISTINCT user_id) AS cohort_size FROM members GROUP BY cohort_month
)
SELECT cohort_month, date_diff('month', cohort_month, month)::INT AS months_since,
       count(DISTINCT user_id) AS active_users, cohort_size, active_users / cohort_size AS retention
FROM members JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
