-- Each player update's typed values, and the texts that don't fit.
WITH typed AS (
    SELECT DISTINCT *,
           CASE WHEN regexp_full_match(trim(birth_date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     AND trim(birth_date, ' ') >= '0001'
                THEN try_cast(trim(birth_date, ' ') AS DATE) END AS born,
           CASE WHEN lower(trim(active, ' ')) IN ('true', 't', 'yes', 'y', 'on', '1') THEN true
                WHEN lower(trim(active, ' ')) IN ('false', 'f', 'no', 'n', 'off', '0') THEN false END AS flag
    FROM player_updates
)
SELECT update_id, born AS birth_date, flag AS active,
       IF(born IS NULL, typed.birth_date, NULL) AS bad_birth_date,
       IF(flag IS NULL, typed.active, NULL) AS bad_active,
       bad_birth_date IS NULL AND bad_active IS NULL AS conforms
FROM typed
