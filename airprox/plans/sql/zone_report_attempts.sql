SELECT report_id, run_at, attempt, outcome, CASE WHEN outcome = 'good' THEN len(entries)::INT END AS entry_count, chosen
FROM {{judged_attempts}}
