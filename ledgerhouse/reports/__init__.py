"""Finance reports built from the ledger, the fact table and the contract tables."""
