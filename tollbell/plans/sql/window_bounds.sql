-- Review windows with UTC times.
SELECT window_id,
    make_timestamp(epoch_us(window_start)) AS window_start,
    make_timestamp(epoch_us(window_end)) AS window_end
FROM review_windows
