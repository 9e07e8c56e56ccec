SELECT report_id, bin_ok FROM judged_reports
