SELECT id, course, name, userid, ${epoch_timestamps}, usermodified FROM forum_discussions
