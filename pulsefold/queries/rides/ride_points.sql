-- Trackpoints with finite measures, UTC times, the rider, and the time since the ride's start.
SELECT
    *,
    lower(rider) AS about,
    strftime(point_time, '%d/%m/%Y') AS ride_date,
    min(point_time) OVER (PARTITION BY upload_id, file_name) AS started_at,
    epoch_us(point_time) - epoch_us(started_at) AS elapsed_us,
    elapsed_us / 1e6 AS time_secs
FROM (
    SELECT
        upload_id,
        file_name,
        point_seq,
        make_timestamp(epoch_us(point_time)) AS point_time,
        if(isfinite(distance_meters), distance_meters, NULL) AS distance_meters,
        if(isfinite(heart_rate), heart_rate, NULL) AS heart_rate,
        if(isfinite(cadence), cadence, NULL) AS cadence,
        if(isfinite(speed), speed, NULL) AS speed,
        if(isfinite(watts), watts, NULL) AS watts,
        string_split(replace(file_name, '.tcx', ''), '_') AS pieces,
        coalesce(pieces[3], pieces[1]) AS rider
    FROM trackpoints
)
