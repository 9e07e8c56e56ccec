SELECT address, city, zip_code AS zip, no_electricity, basement_flooded, roof_damaged, insurance, bin, latitude,
    longitude, received_at AS time_updated
FROM valid_reports
