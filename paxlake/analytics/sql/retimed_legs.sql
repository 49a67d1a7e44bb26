SELECT s.crid, s.departure_date, s.origin_airport, s.destination_airport,
       n.departure_date AS new_departure_date, epoch(n.departure - s.departure) / 60 AS shift_minutes
FROM stale s
JOIN confirmed n ON n.uci = s.uci AND n.envelop_number = s.last_envelope AND n.formatted_timestamp = s.last_envelope_at
    AND n.origin_airport = s.origin_airport AND n.destination_airport = s.destination_airport
WHERE shift_minutes IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM versions v
    WHERE v.uci = n.uci AND v.departure_date = n.departure_date AND v.formatted_timestamp <= s.formatted_timestamp
        AND v.origin_airport = n.origin_airport AND v.destination_airport = n.destination_airport
)
QUALIFY row_number() OVER (PARTITION BY s.passenger_leg ORDER BY abs(shift_minutes), shift_minutes) = 1
