WITH marks AS (
    SELECT feed_day, unnest(generate_series(
        ${start_of feed_day} + INTERVAL 1 HOUR, ${start_of feed_day + 1}, INTERVAL 1 HOUR
    )) AS as_of
    FROM (SELECT DISTINCT feed_day FROM post_polls)
),
standings AS (
    SELECT feed_day, as_of, product_id, votes_count
    FROM marks JOIN ${vote_polls} USING (feed_day)
    WHERE observed_at <= as_of
    QUALIFY row_number() OVER (PARTITION BY feed_day, as_of, product_id ORDER BY observed_at DESC, seq DESC) = 1
)
SELECT *, lag(place) OVER (PARTITION BY feed_day, product_id ORDER BY as_of) - place AS places_gained
FROM (SELECT *, rank() OVER (PARTITION BY feed_day, as_of ORDER BY votes_count DESC) AS place FROM standings)
