SELECT DISTINCT * FROM reader_activity
