SELECT user_id, NOT is_logout AS online, changed_at, firstname || ' ' || lastname AS full_name
FROM (${presence_changes}) LEFT JOIN platform_users ON id = user_id WHERE next_at IS NULL
