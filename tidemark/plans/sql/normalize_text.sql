SELECT report_id, address, city FROM judged_reports
