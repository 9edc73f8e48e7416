WITH timed AS (FROM (${topic_documents}) WHERE topic = 'learning') ${sliding_alerts}
