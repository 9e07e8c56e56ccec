SELECT channel, received_at::DATE AS load_date, rule_name, count(*) AS n_reports, count(*) FILTER (NOT ok) AS n_failed,
    count(*) FILTER (ok IS NULL) AS n_unknown,
    count(*) FILTER (ok IS NOT TRUE AND len([o FOR o IN outcomes IF o]) = 5) AS n_sole_cause
FROM (SELECT channel, received_at, outcomes, unnest(rule_names) AS rule_name, unnest(outcomes) AS ok
    FROM judged_reports)
GROUP BY ALL
