SELECT * EXCLUDE (enrol_id, arrived_at) FROM (${payments})
