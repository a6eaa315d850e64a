-- The hash mask of every address and email, over the UTF-16 code units of the stripped text.
WITH texts AS (
    SELECT location AS original FROM drivers
    UNION SELECT location FROM driver_updates
    UNION SELECT email FROM driver_contacts
), stripped AS (
    SELECT original, regexp_replace(original, '\A[\x00-\x20]+|[\x00-\x20]+\z', '', 'g') AS stripped
    FROM texts
    WHERE original IS NOT NULL
), encoded AS (
    SELECT *, flatten(list_transform(
        regexp_extract_all(stripped, '(?s).'),
        lambda letter: CASE WHEN unicode(letter) < 65536 THEN [unicode(letter)]
                            ELSE [55296 + (unicode(letter) - 65536) // 1024,
                                  56320 + (unicode(letter) - 65536) % 1024] END)) AS units
    FROM stripped
), folded AS (
    SELECT *, list_reduce(list_prepend(0, units)::BIGINT[],
                          lambda total, unit: (total * 31 + unit) % 4294967296) AS unsigned
    FROM encoded
)
SELECT original, stripped, ((unsigned + 2147483648) % 4294967296 - 2147483648)::INTEGER AS text_hash
FROM folded
