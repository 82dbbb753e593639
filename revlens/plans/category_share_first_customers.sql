-- Category shares over the first 1000 customers by id.
WITH f AS (
WITH p0 AS (
WITH m0 AS (
SELECT reviewerID,
       count(*) FILTER (WHERE category = 'office') AS office_count,
       count(*) FILTER (WHERE category = 'clothing') AS clothing_count,
       count(*) FILTER (WHERE category = 'movies') AS movies_count,
       count(*) FILTER (WHERE category = 'home_garden') AS home_garden_count
FROM reviews
WHERE verified AND category IN (SELECT category FROM categories)
GROUP BY reviewerID, CASE WHEN reviewerID IS NULL THEN category END
), g AS (
  SELECT *, greatest(office_count, clothing_count, movies_count, home_garden_count) AS max_value
  FROM m0
)
SELECT reviewerID, office_count, clothing_count, movies_count, home_garden_count,
       max_value,
       CASE WHEN office_count = max_value THEN 'office'
            WHEN clothing_count = max_value THEN 'clothing'
            WHEN movies_count = max_value THEN 'movies'
            WHEN home_garden_count = max_value THEN 'home_garden' END AS most_often
FROM g
)
SELECT * FROM p0 ORDER BY reviewerID ASC NULLS LAST, most_often ASC NULLS LAST LIMIT 1000
)
SELECT most_often AS category, sum(max_value) AS total,
       sum(max_value) / sum(sum(max_value)) OVER () AS share
FROM f GROUP BY most_often
