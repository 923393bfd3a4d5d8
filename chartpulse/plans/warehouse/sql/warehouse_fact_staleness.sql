SELECT fecha, nombre, count(*) AS facts,
    count(*) FILTER (first_score <> latest_score) AS outdated_facts,
    sum(first_score)::BIGINT AS loaded_total, sum(latest_score)::BIGINT AS latest_total,
    sum(first_score)::DOUBLE / nullif(sum(latest_score), 0) AS captured_share
FROM ({{facts_then_and_now}})
GROUP BY fecha, nombre
