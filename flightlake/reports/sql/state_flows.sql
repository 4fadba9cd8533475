SELECT origin_state, dest_state, count(*) AS total_flights,
    coalesce(sum(distance) FILTER (distance > 0), 0)::BIGINT AS total_distance,
    count(*) FILTER (delayed) AS total_delayed_flights,
    count(*) / sum(count(*)) OVER (PARTITION BY origin_state) * 100 AS origin_share
FROM (
    SELECT *,
        (SELECT min(state) FROM airports WHERE iata_code = origin_airport) AS origin_state,
        (SELECT min(state) FROM airports WHERE iata_code = destination_airport) AS dest_state
    FROM facts
)
GROUP BY origin_state, dest_state
