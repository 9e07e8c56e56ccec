SELECT report_id, batch_id, received_at AS time_updated, IF(is_valid IS NULL, 'unknown', 'failed') AS verdict,
    coalesce(array_to_string([name FOR name, i IN rule_names IF NOT outcomes[i]], ','), '') AS failed_rules,
    coalesce(array_to_string([name FOR name, i IN rule_names IF outcomes[i] IS NULL], ','), '') AS unknown_rules
FROM judged_reports
WHERE is_valid IS NOT TRUE
