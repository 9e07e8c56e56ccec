SELECT report_id, address_key, house_number, street
FROM damage_reports
LEFT JOIN address_keys USING (address)
