-- Calendar from January 1 of the year before the first reading to December 31 of the year after the last.
WITH b AS (
  SELECT make_date(CAST(year(min(timestamp_lectura)) AS INTEGER) - 1, 1, 1) AS s,
         make_date(CAST(year(max(timestamp_lectura)) AS INTEGER) + 1, 12, 31) AS e
  FROM well_readings
), d AS (SELECT CAST(unnest(generate_series(s, e, INTERVAL 1 DAY)) AS DATE) AS date FROM b)
SELECT CAST(strftime(date, '%Y%m%d') AS INTEGER) AS date_key, date,
  CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
  CAST(day(date) AS INTEGER) AS day, CAST(quarter(date) AS INTEGER) AS quarter,
  CASE WHEN month(date) <= 6 THEN 1 ELSE 2 END AS half, strftime(date, '%Y-%m') AS year_month,
  CAST(isodow(date) AS INTEGER) AS day_of_week, monthname(date) AS month_name,
  dayname(date) AS day_name
FROM d
