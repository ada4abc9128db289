-- Each spine year's credits and mean rating next to the previous year's.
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
),
yr AS (SELECT actorid, year, COUNT(*) AS n, AVG(CAST(rating AS DOUBLE)) AS m FROM c GROUP BY actorid, year),
cur AS (
    SELECT s.actorid, s.year, s.first_year, COALESCE(y.n, 0) AS n, y.m
    FROM spine s LEFT JOIN yr y USING (actorid, year)
)
SELECT a.actorid, a.year, CAST(a.n AS BIGINT) AS films_in_year,
       CAST(CASE WHEN a.year = greatest(a.first_year, 1970) THEN NULL ELSE COALESCE(p.n, 0) END AS BIGINT) AS prev_films_in_year,
       a.m AS mean_rating_in_year,
       CASE WHEN a.year = greatest(a.first_year, 1970) THEN NULL ELSE p.m END AS prev_mean_rating,
       a.m - CASE WHEN a.year = greatest(a.first_year, 1970) THEN NULL ELSE p.m END AS rating_change
FROM cur a LEFT JOIN yr p ON p.actorid = a.actorid AND p.year = a.year - 1
