-- Every row's destination and broken rules.
SELECT line_id, process_month, if(len(names) = 0, 'validated', 'quarantine') AS destination,
       coalesce(array_to_string(names, ','), '') AS violations
FROM (
    SELECT *, [outcome.key FOR outcome IN map_entries(broken) IF outcome.value] AS names
    FROM ${rule_outcomes}
)
