WITH RECURSIVE coded AS (
    SELECT geohash, count(*) AS events, list_sum([
        (strpos('0123456789bcdefghjkmnpqrstuvwxyz', geohash[5 - digit]) - 1) << (5 * digit) FOR digit IN range(5)
    ])::BIGINT AS code
    FROM {{event_lookup_keys}} WHERE geohash IS NOT NULL GROUP BY geohash HAVING count(*) >= 10
), busy AS (
    SELECT geohash, events, list_sum([((code >> (2 * place)) & 1) << place FOR place IN range(13)]) AS x,
           list_sum([((code >> (2 * place + 1)) & 1) << place FOR place IN range(12)]) AS y
    FROM coded
), touching AS (
    SELECT a.geohash AS one, b.geohash AS other
    FROM busy a JOIN busy b ON b.y BETWEEN a.y - 1 AND a.y + 1 AND abs(a.x - b.x) IN (0, 1, 8191)
), reach AS (
    SELECT geohash, geohash AS reached FROM busy
    UNION
    SELECT geohash, other FROM reach JOIN touching ON one = reached
)
SELECT cell.geohash, cell.events, min(reached) AS zone_id, count(*) AS zone_cells,
       sum(mate.events)::BIGINT AS zone_events
FROM busy cell JOIN reach USING (geohash) JOIN busy mate ON mate.geohash = reached
GROUP BY cell.geohash, cell.events
