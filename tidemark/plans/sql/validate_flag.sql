SELECT report_id, is_valid FROM judged_reports
