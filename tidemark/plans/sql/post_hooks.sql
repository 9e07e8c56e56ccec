SELECT report_id, is_valid,
    is_valid IS NOT TRUE AND (no_electricity OR basement_flooded OR roof_damaged) IS TRUE AS call_back
FROM judged_reports
