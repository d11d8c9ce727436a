SELECT * FROM user_types WHERE date < DATE '2022-12-26' AND isodow(DATE '2022-12-26') = 1
