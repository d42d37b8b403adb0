-- The stock export without copies.
SELECT DISTINCT * FROM leftovers
