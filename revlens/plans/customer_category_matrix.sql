-- One row per customer with a zero-filled verified count per category.
SELECT reviewerID,
       count(*) FILTER (WHERE category = 'office') AS office_count,
       count(*) FILTER (WHERE category = 'clothing') AS clothing_count,
       count(*) FILTER (WHERE category = 'movies') AS movies_count,
       count(*) FILTER (WHERE category = 'home_garden') AS home_garden_count
FROM reviews
WHERE verified AND category IN (SELECT category FROM categories)
GROUP BY reviewerID, CASE WHEN reviewerID IS NULL THEN category END
