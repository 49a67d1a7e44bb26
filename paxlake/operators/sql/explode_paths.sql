SELECT record_id, age, category, crid, passenger_type AS passengerType, tattoo, uci, weight,
       booking_status AS bookingStatus, operating_airline AS operatingAirline,
       departure_date AS departureDate, arrival_date AS arrivalDate,
       destination_airport AS destinationAirport, origin_airport AS originAirport
FROM delivered_passengers JOIN delivered_flights USING (record_id)
