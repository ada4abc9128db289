-- Changes against the previous year by a self-join, streak ids by a running count via a range join.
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
chg AS (
    SELECT x.actorid, x.year, x.actor, x.quality_class, x.is_active,
           p.quality_class AS prev_quality_class, p.is_active AS prev_is_active,
           CASE WHEN p.actorid IS NULL THEN 0
                WHEN x.quality_class IS NOT DISTINCT FROM p.quality_class
                 AND x.is_active IS NOT DISTINCT FROM p.is_active THEN 0
                ELSE 1 END AS changed
    FROM snap x LEFT JOIN snap p ON p.actorid = x.actorid AND p.year = x.year - 1
),
strk AS (
    SELECT a.actorid, a.year, a.actor, a.quality_class, a.is_active, a.prev_quality_class, a.prev_is_active,
           a.changed, SUM(b.changed) AS streak_id
    FROM chg a JOIN chg b ON b.actorid = a.actorid AND b.year <= a.year
    GROUP BY ALL
)
SELECT actorid, year, quality_class, is_active, prev_quality_class, prev_is_active,
       CAST(changed AS INTEGER) AS changed, CAST(streak_id AS BIGINT) AS streak_id
FROM strk
