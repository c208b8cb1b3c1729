-- Lines without one of their two rates, and the last known rates.
SELECT line_id, process_month, balance_currency_id,
       this.rate AS current_rate, this.rate_month AS current_from,
       before.rate AS prior_rate, before.rate_month AS prior_from,
       amount_balance::DECIMAL(34, 2) * this.rate AS estimated_national
FROM (FROM ${ledger_lines} WHERE is_valid_month AND balance_currency_id IS NOT NULL)
ASOF LEFT JOIN ${usable_rates} this
    ON this.currency = balance_currency_id AND process_month >= this.rate_month
ASOF LEFT JOIN ${usable_rates} before
    ON before.currency = balance_currency_id AND process_month > before.rate_month
WHERE current_from IS DISTINCT FROM process_month
   OR prior_from IS DISTINCT FROM process_month - if(process_month % 100 = 1, 89, 1)
