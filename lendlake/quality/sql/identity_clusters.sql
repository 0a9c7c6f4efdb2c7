-- Every customer starts as its own cluster and takes over any smaller id that a neighbour has.
WITH RECURSIVE profiles AS (
    SELECT DISTINCT repair_id(customer_id) AS id, ssn FROM raw_attributes WHERE customer_id <> ''
),
spokes AS (
    SELECT id, min(id) OVER (PARTITION BY ssn) AS hub
    FROM profiles
    WHERE regexp_full_match(ssn, '[0-9]{3}-[0-9]{2}-[0-9]{4}') AND ssn <> '000-00-0000'
),
links AS (SELECT id AS here, hub AS there FROM spokes UNION SELECT hub, id FROM spokes),
reached(id, origin) AS (
    SELECT id, id FROM profiles
    UNION
    SELECT there, origin FROM reached JOIN links ON here = id WHERE origin < there
)
SELECT id AS customer_id, min(origin) AS cluster_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reached
GROUP BY id
