SELECT message_id, logged_at, reject_reason, payload FROM {{decoded_messages}} WHERE reject_reason IS NOT NULL
