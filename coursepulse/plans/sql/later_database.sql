-- Entries of a WITH clause that put the later platform tables in the place of the earlier ones.
platform_users AS (SELECT * REPLACE (deleted::BIGINT AS deleted) FROM later_platform_users),
courses AS (SELECT * REPLACE (visible::BIGINT AS visible) FROM later_courses),
course_categories AS (SELECT * REPLACE (visible::BIGINT AS visible) FROM later_course_categories),
enrol_methods AS (FROM later_enrol_methods),
forum_discussions AS (FROM later_forum_discussions)
