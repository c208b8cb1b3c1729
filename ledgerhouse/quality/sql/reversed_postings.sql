-- Each line that adds to a booking's open lines, with the first later line that takes it back.
WITH counted AS (
    SELECT line_id, posted_at, amount_tech, booking,
           sum(sign(amount_tech))
               OVER (PARTITION BY booking, abs(amount_tech) ORDER BY posted_at, line_id) AS open
    FROM (
        SELECT *, [company_id, company_version, branch_id, branch_version, contract_number,
                   contract_year, account_id, account_version, transaction_type, currency_id]
                   AS booking
        FROM ${ledger_lines}
    )
    WHERE list_count(booking) = len(booking) AND amount_tech <> 0
)
SELECT a.line_id, a.posted_at, a.amount_tech,
       b.line_id AS reversal_line_id, b.posted_at AS reversed_at
FROM counted a
JOIN counted b ON a.booking = b.booking AND a.amount_tech = -b.amount_tech
              AND b.open = a.open - sign(a.amount_tech)
WHERE sign(a.open) = sign(a.amount_tech) AND (a.posted_at, a.line_id) < (b.posted_at, b.line_id)
QUALIFY row_number() OVER (PARTITION BY a.line_id ORDER BY b.posted_at, b.line_id) = 1
