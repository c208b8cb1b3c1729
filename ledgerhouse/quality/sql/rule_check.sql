-- Violations per company and rule.
SELECT company_id, outcome.key AS rule_name, count(*) AS checked_rows,
       count(*) FILTER (outcome.value) AS failed_rows,
       min(line_id) FILTER (outcome.value) AS first_line_id
FROM (SELECT company_id, line_id, unnest(map_entries(broken)) AS outcome FROM ${rule_outcomes})
GROUP BY ALL
