SELECT * FROM entitlements WHERE DATE '2022-12-26' - ingest_time::DATE BETWEEN 1 AND 91
