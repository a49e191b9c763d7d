-- Mean EPA and non-NULL counts per game and team, on offense and defense,
-- over all and over competitive plays of each play's earliest regular-season delivery
-- (ties on the receiving time go to the smallest kept values, NULL first).
WITH first_plays AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY id ORDER BY receivedAt, gameId NULLS FIRST, offense NULLS FIRST, defense NULLS FIRST,
                ppa NULLS FIRST, period NULLS FIRST, offenseScore NULLS FIRST, defenseScore NULLS FIRST) AS rn
        FROM plays WHERE seasonType = 'regular'
    ) WHERE rn = 1
),
flagged AS (
    SELECT *, period BETWEEN 1 AND 4 AND NOT coalesce(
        (period >= 3 AND abs(offenseScore - defenseScore) > 38)
        OR (period = 4 AND abs(offenseScore - defenseScore) > 28), false) AS close
    FROM first_plays
),
sides AS (
    SELECT gameId AS game_id, offense AS team, 'off' AS side, ppa, close FROM flagged
    UNION ALL
    SELECT gameId AS game_id, defense AS team, 'def' AS side, ppa, close FROM flagged
)
SELECT game_id, team,
    avg(ppa) FILTER (WHERE side = 'off') AS off_epa,
    count(ppa) FILTER (WHERE side = 'off') AS off_plays,
    avg(ppa) FILTER (WHERE side = 'def') AS def_epa,
    count(ppa) FILTER (WHERE side = 'def') AS def_plays,
    avg(ppa) FILTER (WHERE side = 'off' AND close) AS close_off_epa,
    count(ppa) FILTER (WHERE side = 'off' AND close) AS close_off_plays,
    avg(ppa) FILTER (WHERE side = 'def' AND close) AS close_def_epa,
    count(ppa) FILTER (WHERE side = 'def' AND close) AS close_def_plays
FROM sides
GROUP BY game_id, team
