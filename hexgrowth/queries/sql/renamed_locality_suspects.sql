WITH days AS (
    SELECT locality_pid, date_created AS peak_date, count(*) AS peak_addresses,
           sum(count(*)) OVER (PARTITION BY locality_pid)::BIGINT AS addresses
    FROM joined WHERE locality_pid IS NOT NULL GROUP BY locality_pid, date_created
),
former AS (
    SELECT j.locality_pid, j.date_created AS peak_date, h.locality_name AS former_name
    FROM joined AS j JOIN address_history AS h USING (longitude, latitude)
    WHERE h.date_retired = j.date_created AND h.locality_name IS NOT NULL
    GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY j.locality_pid, j.date_created
                               ORDER BY count(DISTINCT h.gnaf_pid) DESC, h.locality_name) = 1
)
SELECT locality_pid, addresses, peak_date, peak_addresses, former_name
FROM days LEFT JOIN former USING (locality_pid, peak_date)
WHERE addresses >= 20 AND peak_addresses > addresses / 2 AND year(peak_date) > 2012
