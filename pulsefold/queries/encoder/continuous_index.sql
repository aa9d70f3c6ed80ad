-- uses: encoder_continuous
SELECT file_id, rep, time_in_rep, time_index FROM encoder_continuous
