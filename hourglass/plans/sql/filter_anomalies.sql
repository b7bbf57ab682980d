-- Band-eligible readings strictly outside the band; NaN never alerts.
SELECT * FROM ({threshold_lookup}) WHERE NOT isnan(value) AND (value < normal_min OR value > normal_max)
