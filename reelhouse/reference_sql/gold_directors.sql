-- The director dimension copied to gold.
SELECT id, director FROM director_names
