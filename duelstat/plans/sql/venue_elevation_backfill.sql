-- Venue elevation in feet: the venue's own value in metres when it is a
-- number other than the -1000000 sentinel, else the fallback list's value.
WITH own AS (
    SELECT *, TRY_CAST(trim(elevation) AS DOUBLE) AS metres FROM venues
),
picked AS (
    SELECT o.id AS venue_id, o.name, o.latitude, o.longitude, o.dome, o.timezone,
           CASE WHEN o.metres IS NOT NULL AND o.metres <> -1000000 THEN o.metres * 3.28084 END AS own_ft,
           e.elevation_feet AS fallback_ft
    FROM own o LEFT JOIN venue_elevations e ON e.venue_id = o.id
)
SELECT venue_id, name, latitude, longitude, dome, timezone,
       round(coalesce(own_ft, fallback_ft), 1) AS elevation_ft,
       CASE WHEN own_ft IS NOT NULL THEN 'own' WHEN fallback_ft IS NOT NULL THEN 'fallback' END AS source
FROM picked
