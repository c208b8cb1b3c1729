"""Models fitted on the ledger and on the job log."""
