SELECT crid, departure_date, origin_airport, destination_airport, uci,
       formatted_timestamp AS confirmed_at, last_envelope_at
FROM stale
