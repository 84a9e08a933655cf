-- load_marketing_spend
-- reads: raw tables only
SELECT month, channel, spend_brl FROM marketing_spend
