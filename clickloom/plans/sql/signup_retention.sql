WITH cohorts AS (
    SELECT username, create_time::DATE AS cohort_day, count(*) OVER (PARTITION BY create_time::DATE) AS cohort_size
    FROM {{dim_user_info}}
)
SELECT cohort_day, (dt - cohort_day)::INTEGER AS day_number, cohort_size, count(DISTINCT username) AS active_members,
       count(DISTINCT username) / cohort_size AS retention
FROM {{timed_events}} JOIN cohorts USING (username)
WHERE dt >= cohort_day GROUP BY cohort_day, day_number, cohort_size
