-- The time that the text in column "date" spells, without its zone.
CASE WHEN regexp_full_match(
        date, '\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)?)?')
    THEN try_cast(regexp_extract(date, '^.{10}(.{9}(\.\d+)?)?') AS TIMESTAMP)
END
