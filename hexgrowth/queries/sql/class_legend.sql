WITH palettes(metric, colours) AS (
    VALUES ('percent', ['#fee5d9', '#fcbba1', '#fc9272', '#fb6a4a', '#ef3b2c', '#cb181d', '#99000d']),
           ('difference', ['#feedde', '#fdd0a2', '#fdae6b', '#fd8d3c', '#f16913', '#d94801', '#8c2d04'])
),
classed AS (
    SELECT zoom, metric, difference, if(metric = 'percent', percent, difference) AS value,
           len([step FOR step IN [0, 25, 50, 100, 200, 500]
                IF if(metric = 'percent', percent, difference / 4 ** greatest(0, 11 - zoom)) > step]) AS class_index
    FROM growth JOIN zooms USING (level), palettes
)
SELECT zoom, metric, class_index::INT AS class_index, colours[class_index + 1] AS colour, count(value) AS cells,
       coalesce(sum(difference), 0)::BIGINT AS new_addresses, min(value) AS min_value, max(value) AS max_value
FROM (FROM zooms, palettes, range(7) AS classes(class_index)) LEFT JOIN classed USING (zoom, metric, class_index)
GROUP BY ALL
