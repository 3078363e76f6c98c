-- The price of every trip.
SELECT trip_id, starttime, bikeid, tariff_era, payer, season_factor, price AS trip_revenue
FROM {priced_trips}
