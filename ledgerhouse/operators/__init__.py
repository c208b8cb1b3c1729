"""Generic DataFrame operators that are independent of the ledger domain and tolerate data skew."""
