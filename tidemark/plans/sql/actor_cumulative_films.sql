-- Every credit up to each spine year, by a range join of credits to the spine.
WITH c AS (SELECT * FROM actor_films WHERE actorid IS NOT NULL),
firsts AS (SELECT actorid, MIN(year) AS first_year, MAX(actor) AS actor FROM c GROUP BY actorid),
spine AS (
    SELECT f.actorid, f.first_year, f.actor, CAST(y.year AS INTEGER) AS year
    FROM firsts f JOIN (SELECT unnest(range(1970, 2022)) AS year) y ON y.year >= greatest(f.first_year, 1970)
),
acc AS (
    SELECT s.actorid, s.year, SUM(CAST(c.rating AS DOUBLE)) AS rsum, COUNT(c.rating) AS rcnt
    FROM spine s JOIN c ON c.actorid = s.actorid AND c.year <= s.year
    GROUP BY s.actorid, s.year
),
exact AS (SELECT actorid, year, COUNT(*) AS n FROM c GROUP BY actorid, year),
snap AS (
    SELECT s.actorid, s.year, COALESCE(s.actor, '-') AS actor,
           CASE WHEN a.rcnt > 0 AND a.rsum > 8 * a.rcnt THEN 'star'
                WHEN a.rcnt > 0 AND a.rsum > 7 * a.rcnt THEN 'good'
                WHEN a.rcnt > 0 AND a.rsum > 6 * a.rcnt THEN 'average'
                ELSE 'bad' END AS quality_class,
           e.n IS NOT NULL AS is_active
    FROM spine s JOIN acc a USING (actorid, year) LEFT JOIN exact e USING (actorid, year)
)
SELECT s.actorid, s.year,
       list({'film': c.film, 'votes': c.votes, 'rating': c.rating, 'filmid': c.filmid}
            ORDER BY c.year, c.film NULLS FIRST, c.votes NULLS FIRST, c.rating NULLS FIRST, c.filmid NULLS FIRST) AS films,
       CAST(COUNT(*) AS INTEGER) AS n_films
FROM spine s JOIN c ON c.actorid = s.actorid AND c.year <= s.year
GROUP BY s.actorid, s.year
