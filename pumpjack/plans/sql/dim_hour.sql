-- The 24 hours of the day; 6 to 18 are day hours.
SELECT CAST(h AS INTEGER) AS hour, lpad(CAST(h AS VARCHAR), 2, '0') || ':00' AS label,
  CASE WHEN h BETWEEN 6 AND 18 THEN 'Dia' ELSE 'Noche' END AS period
FROM range(24) t(h)
