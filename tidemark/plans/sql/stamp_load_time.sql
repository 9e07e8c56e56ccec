SELECT report_id, batch_id, max(received_at) OVER () AS time_updated FROM damage_reports
