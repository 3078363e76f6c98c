-- Every trip with the row of the price list that applies to it, and its price.
WITH price_list (tariff_era, payer, above, up_to, base_fee, bracket_fee, block_fee) AS (
    VALUES
        ('early', 'customer', NULL, 30, 7e0, 0e0, 0),
        ('early', 'customer', 30, 60, 7, 2, 0),
        ('early', 'customer', 60, 90, 7, 6, 0),
        ('early', 'customer', 90, NULL, 7, 6, 8),
        ('early', 'subscriber', NULL, 30, 0, 0, 0),
        ('early', 'subscriber', 30, 60, 0, 1.5, 0),
        ('early', 'subscriber', 60, 90, 0, 4.5, 0),
        ('early', 'subscriber', 90, NULL, 0, 4.5, 6),
        ('late', 'customer', NULL, 30, 9.95, 0, 0),
        ('late', 'customer', 30, NULL, 9.95, 0, 3),
        ('late', 'subscriber', NULL, 180, 0, 0, 0),
        ('late', 'subscriber', 180, NULL, 0, 0, 3)
), keyed AS (
    SELECT *,
        if(year(starttime) BETWEEN 2013 AND 2015, 'early', 'late') AS tariff_era,
        if(usertype = 'Customer', 'customer', 'subscriber') AS payer,
        [0.8e0, 1, 1.2, 1][season_ord] AS season_factor,
        finite_seconds / 60 AS trip_minutes
    FROM {labelled_trips}
)
SELECT t.*, base_fee,
    bracket_fee + block_fee * ceil((trip_minutes - coalesce(above, 0)) / 30) AS overtime_fee,
    (base_fee + overtime_fee) * season_factor AS price
FROM keyed t JOIN price_list p USING (tariff_era, payer)
WHERE coalesce(coalesce(trip_minutes, 0) > above, true)
  AND coalesce(coalesce(trip_minutes, 0) <= up_to, true)
