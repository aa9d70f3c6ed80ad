-- uses: ride_points, latest_weights
SELECT
    rider,
    ride_date,
    user_id,
    'Bike' AS exercise,
    weight AS weight_kg,
    max(distance_meters) AS distance_m,
    max(time_secs) AS time_s,
    max(heart_rate) AS max_hr,
    avg(heart_rate) AS avg_hr,
    avg(watts) AS avg_power_w
FROM ride_points
JOIN latest_weights USING (about)
GROUP BY ALL
