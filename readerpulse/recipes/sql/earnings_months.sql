SELECT *, date_trunc('month', date)::DATE AS month_start FROM page_earnings
