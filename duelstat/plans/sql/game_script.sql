-- Each team's regular-season game labelled by its mean score margin over its
-- offensive plays (each play's earliest delivery; ties on the receiving time
-- go to the smallest kept values, NULL first), with the label's ordinal code.
WITH first_plays AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY id ORDER BY receivedAt, gameId NULLS FIRST, season NULLS FIRST, offense NULLS FIRST,
                offenseScore NULLS FIRST, defenseScore NULLS FIRST) AS rn
        FROM plays WHERE seasonType = 'regular'
    ) WHERE rn = 1
),
games AS (
    SELECT gameId AS game_id, offense AS team, first(season) AS season,
           avg(offenseScore - defenseScore) AS avg_margin
    FROM first_plays GROUP BY gameId, offense
),
labelled AS (
    SELECT *, CASE WHEN avg_margin IS NULL THEN NULL WHEN avg_margin > 21 THEN 'dominant'
                   WHEN avg_margin > 10 THEN 'comfortable' WHEN avg_margin >= -9 THEN 'competitive'
                   WHEN avg_margin >= -21 THEN 'deficit' ELSE 'large_deficit' END AS script
    FROM games
)
SELECT game_id, team, season, avg_margin, script,
       CAST(CASE script WHEN 'dominant' THEN 2 WHEN 'comfortable' THEN 1 WHEN 'competitive' THEN 0
                        WHEN 'deficit' THEN -1 WHEN 'large_deficit' THEN -2 END AS INTEGER) AS script_ordinal
FROM labelled
