WITH daily AS (
    SELECT movie_id, delivery_date, title, popularity::DOUBLE AS popularity
    FROM converted_movies
    WHERE movie_id IS NOT NULL AND isfinite(popularity) AND popularity > 0
    QUALIFY row_number() OVER (PARTITION BY movie_id, delivery_date ORDER BY export_seq DESC) = 1
), gains AS (
    SELECT today.*, today.popularity - earlier.popularity AS gain,
           (today.delivery_date - earlier.delivery_date)::INTEGER AS days
    FROM daily today
    ASOF JOIN daily earlier ON today.movie_id = earlier.movie_id AND today.delivery_date > earlier.delivery_date
)
SELECT delivery_date, (row_number() OVER (PARTITION BY delivery_date ORDER BY gain DESC, movie_id))::INTEGER AS place,
       movie_id, title, popularity, gain, days
FROM gains
WHERE gain > 0
QUALIFY place <= 10
