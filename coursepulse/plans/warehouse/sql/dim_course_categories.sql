SELECT id AS category_id, name AS category_name, parent, coursecount, visible FROM course_categories
