WITH x AS (SELECT 1)
SELECT 'crash_extract' AS table_name, 'month' AS column_name, count(month) AS non_null, CAST(min(month) AS DOUBLE) AS min,
    CAST(max(month) AS DOUBLE) AS max, avg(month) AS mean, CAST(median(month) AS DOUBLE) AS median, stddev_samp(month) AS stddev FROM crash_extract
UNION ALL SELECT 'crash_extract' AS table_name, 'number_fatalities' AS column_name, count(number_fatalities) AS non_null, CAST(min(number_fatalities) AS DOUBLE) AS min,
    CAST(max(number_fatalities) AS DOUBLE) AS max, avg(number_fatalities) AS mean, CAST(median(number_fatalities) AS DOUBLE) AS median, stddev_samp(number_fatalities) AS stddev FROM crash_extract
UNION ALL SELECT 'fatality_extract' AS table_name, 'month' AS column_name, count(month) AS non_null, CAST(min(month) AS DOUBLE) AS min,
    CAST(max(month) AS DOUBLE) AS max, avg(month) AS mean, CAST(median(month) AS DOUBLE) AS median, stddev_samp(month) AS stddev FROM fatality_extract
UNION ALL SELECT 'fatality_extract' AS table_name, 'age' AS column_name, count(age) AS non_null, CAST(min(age) AS DOUBLE) AS min,
    CAST(max(age) AS DOUBLE) AS max, avg(age) AS mean, CAST(median(age) AS DOUBLE) AS median, stddev_samp(age) AS stddev FROM fatality_extract
