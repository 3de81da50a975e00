-- The players of one birth date with nearly equal names. Names are compared as lists of code points.
WITH names AS (
    SELECT player_id, birth_date, regexp_replace(trim(lower(nfc_normalize(full_name)), ' '), ' +', ' ', 'g') AS name
    FROM players
    WHERE name <> ''
)
SELECT a.player_id, b.player_id AS other_player_id, birth_date, (a.name <> b.name)::INT AS name_distance
FROM names AS a JOIN names AS b USING (birth_date)
WHERE a.player_id < b.player_id
  AND list_bool_or([
      left(a.name, i) = left(b.name, i)
      AND (substr(a.name, i + 2) IN (substr(b.name, i + 1), substr(b.name, i + 2))
           OR substr(a.name, i + 1) = substr(b.name, i + 2))
      FOR i IN range(length(a.name) + 1)])
