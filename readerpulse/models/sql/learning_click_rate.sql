-- The share of events with a product click among those that the click model learns from.
SELECT avg((clicks > 0)::INTEGER) AS rate FROM ${site_events_once} WHERE date <= DATE '2022-09-25'
