SELECT report_id, latitude_ok, longitude_ok FROM judged_reports
