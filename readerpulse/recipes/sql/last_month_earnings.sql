SELECT * FROM page_earnings WHERE year(date) = 2022 AND month(date) = 11
