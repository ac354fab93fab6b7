-- Raw rentals whose trimmed key is present; repeats kept.
SELECT * FROM rentals WHERE rental_id IS NOT NULL AND trim(rental_id) <> ''
