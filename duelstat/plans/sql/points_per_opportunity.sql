-- Points per scoring-opportunity drive for and against, per game and team.
-- A drive's points are the rise in its offense's score over its plays inside
-- the opponent's 40, kickoffs left out; each play's earliest regular-season
-- delivery counts (ties on the receiving time go to the smallest kept
-- values, NULL first).
WITH first_plays AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY id ORDER BY receivedAt, gameId NULLS FIRST, driveId NULLS FIRST, offense NULLS FIRST,
                defense NULLS FIRST, offenseScore NULLS FIRST, yardsToGoal NULLS FIRST, playType NULLS FIRST) AS rn
        FROM plays WHERE seasonType = 'regular'
    ) WHERE rn = 1
),
drives AS (
    SELECT gameId, driveId, offense, defense, max(offenseScore) - min(offenseScore) AS points
    FROM first_plays
    WHERE yardsToGoal <= 40 AND playType <> 'Kickoff'
    GROUP BY gameId, driveId, offense, defense
),
sides AS (
    SELECT gameId AS game_id, offense AS team, 'for' AS side, points FROM drives
    UNION ALL
    SELECT gameId AS game_id, defense AS team, 'against' AS side, points FROM drives
)
SELECT game_id, team,
       count(*) FILTER (WHERE side = 'for') AS opportunities_for,
       avg(points) FILTER (WHERE side = 'for') AS ppo_for,
       count(*) FILTER (WHERE side = 'against') AS opportunities_against,
       avg(points) FILTER (WHERE side = 'against') AS ppo_against
FROM sides
GROUP BY game_id, team
