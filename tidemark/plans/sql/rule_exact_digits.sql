SELECT report_id, zip_code_ok FROM judged_reports
