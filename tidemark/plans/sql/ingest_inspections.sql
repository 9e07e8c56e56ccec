SELECT * FROM judged_inspections
