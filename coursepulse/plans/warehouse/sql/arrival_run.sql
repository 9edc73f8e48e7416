-- The first of a replay's three runs that can see a raw row.
CASE WHEN arrived_at < TIMESTAMPTZ '2025-05-01 00:00:00+00' THEN 1
     WHEN arrived_at < TIMESTAMPTZ '2025-07-01 00:00:00+00' THEN 2 ELSE 3 END
