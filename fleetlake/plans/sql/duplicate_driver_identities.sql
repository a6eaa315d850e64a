WITH RECURSIVE clues (driver_id, clue) AS (
    SELECT driver_id, 'ssn ' || ssn FROM drivers WHERE ssn >= 1000000
    UNION
    SELECT driver_id, 'phone ' || phone_digits FROM $normalize_phones
    WHERE length(phone_digits) >= 10
    UNION
    SELECT driver_id, 'email ' || lower(trim(email, ' ')) FROM driver_contacts
    WHERE contains(email, '@')
), persons (driver_id, person_id) USING KEY (driver_id) AS (
    SELECT driver_id, driver_id
    FROM (SELECT driver_id FROM drivers UNION SELECT driver_id FROM driver_contacts)
    WHERE driver_id IS NOT NULL
    UNION ALL
    SELECT known.driver_id, min(persons.person_id)
    FROM persons
    JOIN clues own ON own.driver_id = persons.driver_id
    JOIN clues shared ON shared.clue = own.clue
    JOIN recurring.persons known ON known.driver_id = shared.driver_id
    WHERE persons.person_id < known.person_id
    GROUP BY known.driver_id
)
SELECT *, count(*) OVER (PARTITION BY person_id) AS id_count FROM persons
