-- read_csv_typed
-- reads: raw tables only
SELECT * FROM purchase_orders
