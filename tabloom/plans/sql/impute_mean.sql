SELECT * REPLACE (
    if(isfinite(trip_distance_km), trip_distance_km,
        avg(trip_distance_km::DOUBLE) FILTER (isfinite(trip_distance_km)) OVER ()) AS trip_distance_km,
    if(isfinite(passenger_count), passenger_count,
        avg(passenger_count::DOUBLE) FILTER (isfinite(passenger_count)) OVER ()) AS passenger_count,
    if(isfinite(base_fare), base_fare,
        avg(base_fare::DOUBLE) FILTER (isfinite(base_fare)) OVER ()) AS base_fare,
    if(isfinite(per_km_rate), per_km_rate,
        avg(per_km_rate::DOUBLE) FILTER (isfinite(per_km_rate)) OVER ()) AS per_km_rate,
    if(isfinite(per_minute_rate), per_minute_rate,
        avg(per_minute_rate::DOUBLE) FILTER (isfinite(per_minute_rate)) OVER ()) AS per_minute_rate,
    if(isfinite(trip_minutes), trip_minutes,
        avg(trip_minutes::DOUBLE) FILTER (isfinite(trip_minutes)) OVER ()) AS trip_minutes,
    if(isfinite(trip_price), trip_price,
        avg(trip_price::DOUBLE) FILTER (isfinite(trip_price)) OVER ()) AS trip_price)
FROM taxi_trips
