SELECT report_id, batch_id, channel, received_at, reported_at, address, city, zip_code,
    no_electricity, basement_flooded, roof_damaged, insurance, bin, latitude, longitude
FROM judged_reports
WHERE NOT is_valid
