SELECT batch_id, count(*) AS n_reports, count(*) FILTER (is_valid IS NOT TRUE) AS n_not_valid,
    rule_names[i] AS worst_rule, count(*) FILTER (outcomes[i] IS NOT TRUE) AS n_worst_rule
FROM (SELECT batch_id, is_valid, rule_names, outcomes, generate_subscripts(outcomes, 1) AS i FROM judged_reports)
GROUP BY batch_id, i, worst_rule
HAVING n_reports >= 20 AND n_not_valid > n_reports / 2
QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY n_worst_rule DESC, i) = 1
