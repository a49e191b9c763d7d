-- Most used non-neutral home venue per team and season (lowest id on ties),
-- counted over each game's earliest delivery.
WITH first_games AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY receivedAt, season NULLS FIRST, week NULLS FIRST, seasonType NULLS FIRST, startDate NULLS FIRST, startTimeTBD NULLS FIRST, neutralSite NULLS FIRST, conferenceGame NULLS FIRST, attendance NULLS FIRST, venueId NULLS FIRST, venue NULLS FIRST, homeTeam NULLS FIRST, homeConference NULLS FIRST, homePoints NULLS FIRST, awayTeam NULLS FIRST, awayConference NULLS FIRST, awayPoints NULLS FIRST, homePregameElo NULLS FIRST, awayPregameElo NULLS FIRST, homePostgameElo NULLS FIRST, awayPostgameElo NULLS FIRST, excitementIndex NULLS FIRST) AS rn
        FROM games
    ) WHERE rn = 1 AND NOT neutralSite AND venueId IS NOT NULL
),
counts AS (
    SELECT homeTeam AS team, season, venueId, count(*) AS n FROM first_games GROUP BY ALL
)
SELECT team, season, arg_min(venueId, (-n, venueId)) AS home_venue_id, sum(n) AS home_games
FROM counts GROUP BY team, season
