-- One row per day of the calendar, and whether any bar has that date.
SELECT d::DATE AS date, year(d)::INTEGER AS year, month(d)::INTEGER AS month, rpad(monthname(d), 9, ' ') AS month_name,
       quarter(d)::INTEGER AS quarter, isodow(d)::INTEGER AS day_of_week, isodow(d) IN (6, 7) AS is_weekend,
       d::DATE IN (SELECT date::DATE FROM price_bars) AS has_bars
FROM range(DATE '2000-01-01', DATE '2051-01-01', INTERVAL 1 DAY) AS days(d)
