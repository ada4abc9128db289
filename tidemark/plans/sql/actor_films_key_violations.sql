-- (actorid, filmid) values that repeat or have a NULL part.
SELECT actorid, filmid, CAST(COUNT(*) AS BIGINT) AS credits
FROM actor_films
GROUP BY actorid, filmid
HAVING COUNT(*) > 1 OR actorid IS NULL OR filmid IS NULL
