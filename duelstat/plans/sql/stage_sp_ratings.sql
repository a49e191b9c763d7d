-- Season ratings flattened to one row per team and season, without the
-- national-average rows.
SELECT year AS season, team AS team_name, conference,
       rating AS sp_rating, ranking AS sp_ranking,
       offense.rating AS sp_offense, offense.ranking AS sp_offense_ranking,
       defense.rating AS sp_defense, defense.ranking AS sp_defense_ranking,
       specialTeams.rating AS sp_special_teams
FROM sp_ratings
WHERE team <> 'nationalAverages'
