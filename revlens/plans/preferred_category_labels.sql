-- Per customer: the largest count, its column and its category.
WITH m AS (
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
  FROM m
)
SELECT reviewerID, max_value,
       CASE WHEN office_count = max_value THEN 'office_count'
            WHEN clothing_count = max_value THEN 'clothing_count'
            WHEN movies_count = max_value THEN 'movies_count'
            WHEN home_garden_count = max_value THEN 'home_garden_count' END AS MAX,
       CASE WHEN office_count = max_value THEN 'office'
            WHEN clothing_count = max_value THEN 'clothing'
            WHEN movies_count = max_value THEN 'movies'
            WHEN home_garden_count = max_value THEN 'home_garden' END AS most_often
FROM g
