SELECT id FROM later_platform_users WHERE deleted
UNION (SELECT id FROM platform_users EXCEPT SELECT id FROM later_platform_users)
