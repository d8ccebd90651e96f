WITH c AS (SELECT lga_name, count(*) AS crash_rows FROM crash_extract WHERE lga_name IS NOT NULL GROUP BY lga_name)
SELECT CAST(rank AS INTEGER) AS rank, lga_name, crash_rows FROM (
    SELECT row_number() OVER (ORDER BY crash_rows DESC, lga_name) AS rank, lga_name, crash_rows FROM c) WHERE rank <= 10
