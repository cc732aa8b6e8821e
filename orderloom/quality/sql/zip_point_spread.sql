-- uses: zip_centroids
WITH distances AS (
    SELECT geolocation_zip_code_prefix,
        pow(sin(radians(c.lat - p.lat) / 2), 2)
            + cos(radians(p.lat)) * cos(radians(c.lat)) * pow(sin(radians(c.lng - p.lng) / 2), 2)
            AS haversine,
        2 * 6371 * asin(sqrt(least(greatest(haversine, 0), 1))) AS km
    FROM address_points p JOIN zip_centroids c USING (geolocation_zip_code_prefix)
    WHERE p.lat BETWEEN -90 AND 90 AND p.lng BETWEEN -180 AND 180
)
SELECT geolocation_zip_code_prefix, count(*) AS n_points, count(*) FILTER (km > 50) AS n_stray,
    median(km) AS median_km, max(km) AS max_km
FROM distances
GROUP BY ALL
