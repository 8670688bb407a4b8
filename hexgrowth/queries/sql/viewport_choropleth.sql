SELECT request_id, level, x, y, if(theme = 'difference', 'difference', 'percent') AS metric,
       len([step FOR step IN [0, 25, 50, 100, 200, 500]
            IF if(theme = 'difference', difference / 4 ** greatest(0, 11 - zoom), percent) > step])::INT AS class_index,
       if(metric = 'percent',
          ['#fee5d9', '#fcbba1', '#fc9272', '#fb6a4a', '#ef3b2c', '#cb181d', '#99000d'],
          ['#feedde', '#fdd0a2', '#fdae6b', '#fd8d3c', '#f16913', '#d94801', '#8c2d04'])[class_index + 1] AS colour,
       (class_index + 1) / 10 AS opacity,
       if(metric = 'percent', percent || '% increase', difference || ' new addresses') AS label
FROM shown
WHERE request_id IS NOT NULL
