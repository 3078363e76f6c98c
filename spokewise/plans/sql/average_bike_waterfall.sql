-- The average bike's price, revenues, costs and profit as steps.
WITH steps AS (
    SELECT unnest(range(1, 10))::INT AS ord,
        unnest(['Начальная стоимость', 'Доход от поездок', 'Доход от подписок', 'Амортизация',
            'Обслуживание', 'Страховка', 'Хранение', 'Маркетинг', 'Итоговая прибыль']) AS component,
        unnest([-avg(bike_price), avg(trip_revenue), avg(subscription_revenue),
            -avg(depreciation_cost), -avg(maintenance_cost), -avg(insurance_cost),
            -avg(storage_cost), -avg(marketing_cost), avg(profit)]) AS value
    FROM {bike_unit_economics}
    HAVING count(*) > 0
)
SELECT *, if(ord < 9, sum(value) OVER (ORDER BY ord), NULL) AS running_total
FROM steps
