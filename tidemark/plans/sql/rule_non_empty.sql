SELECT report_id, address_ok FROM judged_reports
