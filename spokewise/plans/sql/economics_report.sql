-- The report's figures as one long table.
WITH fleet AS {bike_unit_economics},
sections AS (
    SELECT 'fleet' AS section, 'all' AS item, MAP {
        'bikes': count(*),
        'list_price': 554.995e0,
        'total_investment': sum(bike_price),
        'total_profit': sum(profit),
        'overall_roi': 100 * sum(profit) / sum(bike_price),
        'profitable_bikes': count(*) FILTER (profit > 0),
        'profitable_pct': 100 * avg((profit > 0)::INT)
    } AS figures
    FROM fleet
    UNION ALL
    SELECT 'category', category, MAP {
        'bikes': count(*),
        'avg_profit': avg(profit),
        'avg_roi': avg(roi_percent),
        'share_pct': 100 * count(*) / (SELECT count(*) FROM fleet)
    }
    FROM fleet
    GROUP BY category
    UNION ALL
    SELECT 'scenarios', 'all', MAP {
        'scenarios': count(*), 'avg_profit': avg(profit), 'min_roi': min(roi), 'max_roi': max(roi)
    }
    FROM {sensitivity_grid}
)
SELECT section, item, unnest(map_keys(figures)) AS metric, unnest(map_values(figures)) AS value
FROM sections
WHERE EXISTS (SELECT * FROM fleet)
