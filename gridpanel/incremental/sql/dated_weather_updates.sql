-- raw_weather := weather_updates
SELECT * FROM dated_readings
