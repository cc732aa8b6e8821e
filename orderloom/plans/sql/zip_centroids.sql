-- uses: address_points
SELECT geolocation_zip_code_prefix, median(lat) AS lat, median(lng) AS lng
FROM address_points
GROUP BY ALL
