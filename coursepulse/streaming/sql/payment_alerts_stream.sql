WITH timed AS (FROM (${topic_documents}) WHERE topic = 'payments') ${sliding_alerts}
