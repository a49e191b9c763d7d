-- Top-division team-seasons from both sides of completed games (each game's
-- earliest delivery with both scores), with the greatest conference name seen.
WITH first_games AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY receivedAt, season NULLS FIRST, week NULLS FIRST, seasonType NULLS FIRST, startDate NULLS FIRST, startTimeTBD NULLS FIRST, neutralSite NULLS FIRST, conferenceGame NULLS FIRST, attendance NULLS FIRST, venueId NULLS FIRST, venue NULLS FIRST, homeTeam NULLS FIRST, homeConference NULLS FIRST, homePoints NULLS FIRST, awayTeam NULLS FIRST, awayConference NULLS FIRST, awayPoints NULLS FIRST, homePregameElo NULLS FIRST, awayPregameElo NULLS FIRST, homePostgameElo NULLS FIRST, awayPostgameElo NULLS FIRST, excitementIndex NULLS FIRST) AS rn
        FROM games
    ) WHERE rn = 1 AND homePoints IS NOT NULL AND awayPoints IS NOT NULL
),
sides AS (
    SELECT homeTeam AS team, season, homeConference AS conference FROM first_games
    UNION ALL
    SELECT awayTeam AS team, season, awayConference AS conference FROM first_games
)
SELECT team, season, max(conference) AS conference
FROM sides
WHERE team IN (SELECT school FROM teams WHERE lower(trim(classification)) = 'fbs')
GROUP BY team, season
HAVING max(conference) IS NOT NULL
