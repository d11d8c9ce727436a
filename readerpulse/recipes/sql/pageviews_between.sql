SELECT * FROM pageviews WHERE date BETWEEN DATE '2022-11-24' AND DATE '2022-11-28'
