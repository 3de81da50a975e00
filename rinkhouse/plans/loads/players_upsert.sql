-- The players with the newest valid update of each in place of the stored row.
WITH typed AS (
    SELECT DISTINCT *,
           CASE WHEN regexp_full_match(trim(birth_date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     AND trim(birth_date, ' ') >= '0001'
                THEN try_cast(trim(birth_date, ' ') AS DATE) END AS born,
           CASE WHEN lower(trim(active, ' ')) IN ('true', 't', 'yes', 'y', 'on', '1') THEN true
                WHEN lower(trim(active, ' ')) IN ('false', 'f', 'no', 'n', 'off', '0') THEN false END AS flag
    FROM player_updates
), newest AS (
    SELECT player_id, full_name, position, team_id, born AS birth_date, nationality, flag AS active, update_id
    FROM typed
    WHERE (typed.birth_date IS NULL OR born IS NOT NULL) AND (typed.active IS NULL OR flag IS NOT NULL)
      AND player_id IS NOT NULL AND full_name IS NOT NULL
      AND (team_id IS NULL OR team_id IN (SELECT team_id FROM teams))
    QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY updated_at DESC, update_id DESC) = 1
)
SELECT * FROM newest
UNION ALL
SELECT *, NULL FROM players WHERE player_id NOT IN (SELECT player_id FROM newest)
