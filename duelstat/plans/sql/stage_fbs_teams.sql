-- Top-division teams (classification fbs, any case, trimmed) with their location.
SELECT id AS team_id, school, conference, location.city AS city, location.state AS state,
       location.latitude AS latitude, location.longitude AS longitude, location.timezone AS timezone
FROM teams
WHERE lower(trim(classification)) = 'fbs'
