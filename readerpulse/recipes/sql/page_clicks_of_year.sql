SELECT * FROM page_ctr WHERE year(date) = 2022
