-- uses: encoder_samples
SELECT * FROM encoder_samples
