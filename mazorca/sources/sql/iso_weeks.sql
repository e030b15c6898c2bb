-- Every ISO week of the years 1900 to 2100, with its Monday.
SELECT monday::DATE AS week_start, isoyear(monday)::INT AS anio, week(monday)::INT AS semana
FROM generate_series(DATE '1900-01-01', DATE '2100-12-31', INTERVAL 7 DAY) AS days (monday)
