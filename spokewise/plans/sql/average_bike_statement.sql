-- The mean of every per-bike figure.
SELECT count(*) AS bikes, avg(COLUMNS(* EXCLUDE (bike_id, category, flavor)))
FROM {bike_unit_economics}
