SELECT state, date, rule
FROM (
    SELECT state, date,
           low > high AS low_above_high,
           high + low IS NOT NULL AND mean NOT BETWEEN least(high, low) AND greatest(high, low) AS mean_outside_range,
           NOT (high BETWEEN -80 AND 135 AND low BETWEEN -80 AND 135 AND mean BETWEEN -80 AND 135)
               AS temperature_out_of_bounds,
           rain < 0 OR snow < 0 OR wind < 0 AS negative_amount,
           rain > 50 OR snow > 100 OR wind > 200 AS amount_out_of_bounds
    FROM measured_days WHERE date IS NOT NULL
) UNPIVOT (broken FOR rule IN (COLUMNS(* EXCLUDE (state, date))))
WHERE broken
