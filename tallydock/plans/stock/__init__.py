"""Plans for the stock ledger and the buyers' spreadsheets."""
