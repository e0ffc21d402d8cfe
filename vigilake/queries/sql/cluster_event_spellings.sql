WITH RECURSIVE spellings AS (
    SELECT translate(trim(adverse_event, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS spelling,
        count(*) AS record_count
    FROM processed_history GROUP BY 1
), shortened AS (
    SELECT spelling, place, left(spelling, place - 1) || substr(spelling, place + 1) AS rest
    FROM (SELECT spelling, unnest(generate_series(1, length(spelling))) AS place
        FROM spellings WHERE length(spelling) BETWEEN 5 AND 60)
), deletions AS (
    SELECT spelling, rest FROM shortened WHERE length(rest) >= 5 AND rest IN (SELECT spelling FROM spellings)
), links AS (
    SELECT a.spelling, b.spelling AS other FROM shortened AS a JOIN shortened AS b USING (place, rest)
    UNION SELECT spelling, rest FROM deletions UNION SELECT rest, spelling FROM deletions
), reach AS (
    SELECT spelling, spelling AS other FROM spellings
    UNION SELECT reach.spelling, links.other FROM reach JOIN links ON links.spelling = reach.other
)
SELECT own.spelling, own.record_count,
    first(other ORDER BY reached.record_count DESC, other) AS preferred_spelling, count(*) AS cluster_size
FROM spellings AS own JOIN reach USING (spelling) JOIN spellings AS reached ON reached.spelling = other
GROUP BY 1, 2
