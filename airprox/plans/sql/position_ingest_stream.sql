SELECT * EXCLUDE (logged_at, payload, event_time, reject_reason) FROM {{decoded_messages}} WHERE reject_reason IS NULL
