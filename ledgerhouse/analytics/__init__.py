"""Analytics layer: the ledger fact table, its dimensions, and contract relationships."""
