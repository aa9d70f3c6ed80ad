SELECT
    file_id,
    arrived_at,
    date_trunc('week', make_timestamp(epoch_us(arrived_at))::DATE + 6)::DATE AS default_week
FROM booking_files
