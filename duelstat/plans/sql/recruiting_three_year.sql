-- Mean recruiting points per team over the year and the two before, with the
-- number of classes that have points. The mean is rounded half away from
-- zero on its decimal value: binary noise is removed at 8 places, then the
-- value is rounded as a decimal.
SELECT r.team, r.year,
       CAST(round(CAST(round(avg(o.points), 8) AS DECIMAL(18, 8)), 2) AS DOUBLE) AS recruiting_3yr,
       count(o.points) AS classes
FROM recruiting r
LEFT JOIN recruiting o ON o.team = r.team AND o.year BETWEEN r.year - 2 AND r.year
GROUP BY r.team, r.year
