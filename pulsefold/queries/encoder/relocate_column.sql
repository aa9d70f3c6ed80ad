-- uses: encoder_continuous
SELECT time_index AS time, * EXCLUDE (time_index) FROM encoder_continuous
