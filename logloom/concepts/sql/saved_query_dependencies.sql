WITH RECURSIVE
links AS (
    SELECT DISTINCT query_id AS near, resource_id AS far FROM items
    WHERE embeds AND query_id IS NOT NULL AND resource_id IS NOT NULL
),
reach(query_id, depends_on, distance) USING KEY (query_id, depends_on) AS (
    SELECT near, far, 1 FROM links
    UNION ALL
    SELECT DISTINCT r.query_id, far, r.distance + 1
    FROM reach r JOIN links ON near = r.depends_on
    ANTI JOIN recurring.reach known ON known.query_id = r.query_id AND known.depends_on = far
)
FROM reach
