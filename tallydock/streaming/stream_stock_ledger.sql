-- uses: stock_ledger
SELECT * FROM stock_ledger
