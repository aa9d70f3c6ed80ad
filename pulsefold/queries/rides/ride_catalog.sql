-- uses: ride_points
SELECT
    upload_id,
    file_name,
    rider,
    about,
    regexp_split_to_array(about, '[^\pL\pN]+')[1] AS firstname,
    regexp_split_to_array(about, '[^\pL\pN]+')[2] AS surname,
    count(*) AS points,
    started_at,
    max(time_secs) AS duration_secs,
    if(bool_and(watts IS NOT NULL), avg(watts), NULL) AS mean_watts
FROM ride_points
GROUP BY upload_id, file_name, rider, about, started_at
