-- Every landed bar as given, with its local snapshot date.
SELECT ticker, date, open, high, low, close, volume, extraction_at, CAST(left(extraction_at, 10) AS DATE) AS snapshot_date
FROM price_bars
