SELECT * FROM ${earnings_months}
