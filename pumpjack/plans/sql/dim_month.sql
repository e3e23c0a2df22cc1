-- Months of the calendar dimension with their number of dates.
WITH d AS (@@dim_date@@
)
SELECT year_month, year, month, quarter, half, month_name, CAST(count(*) AS INTEGER) AS days
FROM d GROUP BY ALL
