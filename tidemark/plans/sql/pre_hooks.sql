SELECT * FROM repaired_reports
