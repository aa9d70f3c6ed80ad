-- Each panel's test names and results as two lists.
SELECT
    panel_id,
    reg_no,
    [
        'ferritin', 'haemoglobin', 'adjusted_calcium', 'vitamin_d', 'vitamin_b12', 'crp',
        'creatine_kinase', 'tsh', 'free_t4', 'cortisol', 'testosterone', 'oestradiol', 'lh',
        'fsh', 'progesterone', 'gfr'
    ] AS tests,
    [
        ferritin, haemoglobin, adjusted_calcium, vitamin_d, vitamin_b12, crp,
        creatine_kinase, tsh, free_t4, cortisol, testosterone_ia, oestradiol, lh,
        fsh, progesterone, gfr
    ] AS results
FROM lab_panels
