SELECT user_id, max(changed_at) FILTER (NOT is_logout) AS last_login,
       count(session_s) AS session_count, coalesce(sum(session_s), 0)::BIGINT AS total_duration_s
FROM (${presence_changes}) GROUP BY user_id
