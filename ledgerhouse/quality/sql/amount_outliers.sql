-- Lines over a hundred times their group's lower median.
SELECT line_id, transaction_type, currency_id, amount_tech,
       quantile_disc(abs(amount_tech), 0.5) OVER peers AS typical_amount,
       count(*) OVER peers AS group_lines
FROM ${ledger_lines}
WHERE transaction_type IS NOT NULL AND currency_id IS NOT NULL AND amount_tech <> 0
WINDOW peers AS (PARTITION BY transaction_type, currency_id)
QUALIFY group_lines >= 10 AND abs(amount_tech) > 100 * typical_amount::DECIMAL(30, 2)
