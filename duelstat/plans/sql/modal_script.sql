-- Most frequent game-script label per team-season (alphabetically first on
-- ties), its share of the team's games and the number of games. Labels come
-- from each team's mean score margin over its offensive plays (each play's
-- earliest regular-season delivery; ties on the receiving time go to the
-- smallest kept values, NULL first).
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
    SELECT gameId, team, season,
           CASE WHEN m IS NULL THEN NULL WHEN m > 21 THEN 'dominant' WHEN m > 10 THEN 'comfortable'
                WHEN m >= -9 THEN 'competitive' WHEN m >= -21 THEN 'deficit' ELSE 'large_deficit' END AS script
    FROM games
),
counts AS (
    SELECT team, season, script, count(*) AS n FROM labelled WHERE script IS NOT NULL GROUP BY ALL
),
modal AS (
    SELECT team, season, arg_min(script, (-n, script)) AS modal_script, max(n) AS top FROM counts GROUP BY ALL
),
totals AS (
    SELECT team, season, count(DISTINCT gameId) AS games FROM labelled GROUP BY ALL
)
SELECT m.team, m.season, m.modal_script, m.top / t.games AS modal_share, t.games
FROM modal m JOIN totals t USING (team, season)
