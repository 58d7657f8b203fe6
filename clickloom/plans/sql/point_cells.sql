-- The geohash of every point in the inputs: find its cell among the cell edges, then interleave the bits.
WITH points AS (
    SELECT lat, lng FROM mall_events
    UNION SELECT lng, lat FROM mall_events
    UNION SELECT bd09_lat, bd09_lng FROM areas
    UNION SELECT lat, lng FROM {{decoded_messages}}
), edges AS (
    SELECT step, step * 0.0439453125::DOUBLE AS degrees,
           list_sum([((step >> place) & 1) << (2 * place) FOR place IN range(13)])::BIGINT AS spread
    FROM range(8192) AS steps(step)
), coded AS (
    SELECT p.lat, p.lng, x.spread + 2 * y.spread AS code
    FROM (SELECT * FROM points WHERE lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180) p
    ASOF JOIN (SELECT degrees - 180 AS west, spread FROM edges) x ON p.lng >= x.west
    ASOF JOIN (SELECT degrees - 90 AS south, spread FROM edges WHERE step < 4096) y ON p.lat >= y.south
)
SELECT lat, lng, array_to_string(
    ['0123456789bcdefghjkmnpqrstuvwxyz'[((code >> shift) & 31) + 1] FOR shift IN [20, 15, 10, 5, 0]], '') AS geohash
FROM coded
