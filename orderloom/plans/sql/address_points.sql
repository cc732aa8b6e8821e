SELECT repeat('0', greatest(5 - length(geolocation_zip_code_prefix), 0))
        || geolocation_zip_code_prefix AS geolocation_zip_code_prefix,
    CASE WHEN NOT isnan(geolocation_lat) THEN geolocation_lat END AS lat,
    CASE WHEN NOT isnan(geolocation_lng) THEN geolocation_lng END AS lng
FROM geolocation
WHERE geolocation_zip_code_prefix IS NOT NULL
