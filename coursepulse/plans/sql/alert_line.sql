-- The text of an alert, from `event_count` and the epoch second `start_s`.
'• ' || event_count || ' events from '
|| make_timestamp((start_s + 7 * 3600) * 1000000) || '+07:00 to '
|| make_timestamp((start_s + 300 + 7 * 3600) * 1000000) || '+07:00'
