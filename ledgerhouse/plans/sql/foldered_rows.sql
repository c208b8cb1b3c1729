-- Every ledger row with the stage folder that it belongs in.
SELECT *,
       if(is_valid_month, printf('year=%d/month=%02d', process_month // 100, process_month % 100),
          'rejected') AS folder
FROM ${ledger_rows}
