-- Breadth-first search from every table.
WITH RECURSIVE reads AS (FROM ${table_reads}),
paths (origin, reached, hops) USING KEY (origin, reached) AS (
    SELECT source, reader, 1 FROM reads
    UNION ALL
    SELECT DISTINCT p.origin, reader, p.hops + 1
    FROM paths p
    JOIN reads ON source = p.reached
    ANTI JOIN recurring.paths known ON known.origin = p.origin AND known.reached = reader
)
SELECT origin AS upstream_table, reached AS downstream_table, hops,
       origin NOT IN (SELECT reader FROM reads) AS upstream_is_source
FROM paths
WHERE origin <> reached
