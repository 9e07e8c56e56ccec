SELECT report_id, location_ok FROM judged_reports
