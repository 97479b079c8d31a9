-- dated_readings := corrected_readings
SELECT * FROM weather_monthly
