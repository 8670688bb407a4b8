SELECT *, added / nullif(stock - added, 0) AS growth_rate,
       added > 0 AND row_number() OVER (PARTITION BY x, y ORDER BY added DESC, year) = 1 AS is_peak
FROM (
    SELECT x, y, year::INT AS year, count(*) FILTER (year_added = year) AS added,
           count(*) FILTER (year_added <= year) AS stock
    FROM placed, range(2013, 2019) AS years(year)
    WHERE level = 2 AND year_added <= 2018
    GROUP BY ALL
)
