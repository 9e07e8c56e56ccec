SELECT report_id, address, city, latitude_ok, longitude_ok, address_ok, bin_ok, zip_code_ok, location_ok, is_valid
FROM judged_reports
