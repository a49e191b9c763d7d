-- Share of each game-script label among a team-season's labelled regular-season
-- games. A game's label comes from the team's mean score margin over its
-- offensive plays (each play's earliest delivery; ties on the receiving time
-- go to the smallest kept values, NULL first). Shares are rounded half away
-- from zero on their decimal value.
WITH first_plays AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY id ORDER BY receivedAt, gameId NULLS FIRST, season NULLS FIRST, offense NULLS FIRST,
                offenseScore NULLS FIRST, defenseScore NULLS FIRST) AS rn
        FROM plays WHERE seasonType = 'regular'
    ) WHERE rn = 1
),
games AS (
    SELECT gameId, offense AS team, first(season) AS season, avg(offenseScore - defenseScore) AS m
    FROM first_plays GROUP BY gameId, offense
),
labelled AS (
    SELECT team, season,
           CASE WHEN m > 21 THEN 'dominant' WHEN m > 10 THEN 'comfortable' WHEN m >= -9 THEN 'competitive'
                WHEN m >= -21 THEN 'deficit' ELSE 'large_deficit' END AS script
    FROM games WHERE m IS NOT NULL
)
SELECT team, season, count(*) AS games,
       CAST(round(CAST(round(avg(CASE WHEN script = 'dominant' THEN 1.0 ELSE 0.0 END), 9) AS DECIMAL(18, 9)), 3) AS DOUBLE) AS dominant_share,
       CAST(round(CAST(round(avg(CASE WHEN script = 'comfortable' THEN 1.0 ELSE 0.0 END), 9) AS DECIMAL(18, 9)), 3) AS DOUBLE) AS comfortable_share,
       CAST(round(CAST(round(avg(CASE WHEN script = 'competitive' THEN 1.0 ELSE 0.0 END), 9) AS DECIMAL(18, 9)), 3) AS DOUBLE) AS competitive_share,
       CAST(round(CAST(round(avg(CASE WHEN script = 'deficit' THEN 1.0 ELSE 0.0 END), 9) AS DECIMAL(18, 9)), 3) AS DOUBLE) AS deficit_share,
       CAST(round(CAST(round(avg(CASE WHEN script = 'large_deficit' THEN 1.0 ELSE 0.0 END), 9) AS DECIMAL(18, 9)), 3) AS DOUBLE) AS large_deficit_share
FROM labelled
GROUP BY team, season
