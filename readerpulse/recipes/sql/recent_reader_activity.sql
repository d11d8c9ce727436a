SELECT * FROM reader_activity WHERE DATE '2022-12-26' - date BETWEEN 1 AND 91
