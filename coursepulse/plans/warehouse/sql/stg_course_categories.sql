SELECT id, name, parent, coursecount, visible, ${epoch_timestamps} FROM course_categories
