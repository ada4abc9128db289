-- Each cast member with all credits of earlier years, by a range join.
WITH c AS (SELECT * FROM actor_films WHERE actorid IS NOT NULL),
cast_of AS (SELECT DISTINCT actorid, filmid, year, film, rating FROM c WHERE year BETWEEN 1970 AND 2021),
past AS (
    SELECT m.actorid, m.year, COUNT(*) AS credits, SUM(CAST(c.rating AS DOUBLE)) AS rsum, COUNT(c.rating) AS rcnt
    FROM (SELECT DISTINCT actorid, year FROM cast_of WHERE year > 1970) m JOIN c ON c.actorid = m.actorid AND c.year < m.year
    GROUP BY m.actorid, m.year
),
classed AS (
    SELECT m.*, CASE WHEN p.credits IS NULL THEN 'new'
                     WHEN p.rcnt > 0 AND p.rsum > 8 * p.rcnt THEN 'star'
                     WHEN p.rcnt > 0 AND p.rsum > 7 * p.rcnt THEN 'good'
                     WHEN p.rcnt > 0 AND p.rsum > 6 * p.rcnt THEN 'average'
                     ELSE 'bad' END AS class
    FROM cast_of m LEFT JOIN past p USING (actorid, year)
)
SELECT filmid, year, MAX(film) AS film, COUNT(*) AS cast_size, COUNT(*) FILTER (WHERE class = 'star') AS stars,
       COUNT(*) FILTER (WHERE class = 'good') AS good, COUNT(*) FILTER (WHERE class = 'average') AS average,
       COUNT(*) FILTER (WHERE class = 'bad') AS bad, COUNT(*) FILTER (WHERE class = 'new') AS newcomers, AVG(CAST(rating AS DOUBLE)) AS rating
FROM classed GROUP BY filmid, year
