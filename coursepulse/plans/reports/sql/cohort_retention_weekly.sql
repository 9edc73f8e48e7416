WITH members AS (
    SELECT id, date_trunc('week', timecreated)::DATE AS cohort_week,
           count(*) OVER (PARTITION BY cohort_week) AS cohort_size
    FROM (${stg_users}) WHERE deleted = 0 AND epoch(timecreated) > 0
),
activity AS (
    SELECT userid, date_trunc('week', timezone('UTC', timecreated))::DATE AS week
    FROM learning_events
)
SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS weeks_later, cohort_size,
       count(DISTINCT id) AS active_users, active_users / cohort_size AS retention
FROM members JOIN activity ON userid = id WHERE week >= cohort_week GROUP BY 1, 2, 3
