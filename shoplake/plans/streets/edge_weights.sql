WITH located AS (
    FROM street_nodes WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
), known AS (
    SELECT e.id, e.src, e.dst, if(e.max_speed > 0, e.max_speed, 50) AS speed,
           CASE WHEN isfinite(e.distance_m) AND e.distance_m >= 0 THEN e.distance_m END AS stored_distance,
           CASE WHEN isfinite(e.minutes) AND e.minutes >= 0 THEN e.minutes END AS stored_minutes,
           pow(sin(radians(b.lat - a.lat) / 2), 2)
               + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2) AS haversine
    FROM street_edges e LEFT JOIN located a ON a.id = e.src LEFT JOIN located b ON b.id = e.dst
)
SELECT id, src, dst,
       coalesce(stored_distance, 2 * 6371009 * asin(sqrt(if(haversine > 1, 1, haversine)))) AS distance_m,
       coalesce(stored_minutes, distance_m * 0.06 / speed) AS minutes,
       distance_m IS NOT NULL AND (stored_distance IS NULL OR stored_minutes IS NULL) AS filled
FROM known
