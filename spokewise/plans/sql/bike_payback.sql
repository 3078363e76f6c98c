-- Each bike's payback time.
SELECT bike_id, category, bike_price, profit,
    30 * profit / active_days AS monthly_profit,
    if(profit > 0, bike_price / monthly_profit, NULL) AS payback_months,
    CASE WHEN profit <= 0 THEN 'never'
         WHEN profit >= bike_price THEN 'paid_back'
         WHEN payback_months <= 12 * bike_lifespan THEN 'within_lifespan'
         ELSE 'beyond_lifespan' END AS status
FROM {bike_unit_economics}
