-- One row per seq of the landed readings.
SELECT DISTINCT ON (seq) * FROM sensor_readings
