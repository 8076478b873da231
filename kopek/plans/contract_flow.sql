-- Open contracts of each branch from one register export to the next.
-- DuckDB check over the tables as views named after them.
WITH contract_fields AS (
    SELECT file_name, line_no, exported_on,
           list_transform(
               regexp_extract_all(line || ';', '("(?:[^"\\]|\\.)*"[^;]*|[^;"][^;]*|);', 1),
               lambda x: nullif(CASE WHEN regexp_full_match(x, '"(.*)"')
                                THEN regexp_replace(substr(x, 2, length(x) - 2), '\\(.)', '\1', 'g') ELSE x END, '')) AS f
    FROM contract_exports
    WHERE NOT regexp_full_match(line, '[\x00-\x20]*')
),
exports AS (
    SELECT exported_on, row_number() OVER (ORDER BY exported_on) AS number FROM contract_exports GROUP BY exported_on
),
states AS (
    SELECT number, exported_on, f[6] AS CN, f[5] AS branch,
           CASE WHEN regexp_full_match(f[8], '[0-9]{2}\.[0-9]{2}\.[0-9]{4}')
                THEN CAST(try_strptime(f[8], '%d.%m.%Y') AS DATE) END AS close_date
    FROM contract_fields JOIN exports USING (exported_on)
    WHERE f[6] IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY exported_on, CN ORDER BY file_name DESC, line_no DESC) = 1
),
held AS (
    SELECT number, CN, branch FROM states WHERE close_date IS NULL OR close_date > exported_on
),
pairs AS (
    SELECT coalesce(n.number, b.number + 1) AS number, n.CN IS NOT NULL AS now, b.CN IS NOT NULL AS before,
           n.branch AS branch_now, b.branch AS branch_before
    FROM held n FULL JOIN held b ON n.CN = b.CN AND n.number = b.number + 1
),
sides AS (
    SELECT number, branch_before AS branch, 1 AS opening, 0 AS added, 0 AS moved_in,
           CAST(now AND branch_now IS DISTINCT FROM branch_before AS INT) AS moved_out,
           CAST(NOT now AS INT) AS gone, 0 AS closing
    FROM pairs WHERE before
    UNION ALL
    SELECT number, branch_now, 0, CAST(NOT before AS INT),
           CAST(before AND branch_now IS DISTINCT FROM branch_before AS INT), 0, 0, 1
    FROM pairs WHERE now
)
SELECT exported_on, branch, CAST(sum(opening) AS BIGINT) AS opening, CAST(sum(added) AS BIGINT) AS added,
       CAST(sum(moved_in) AS BIGINT) AS moved_in, CAST(sum(moved_out) AS BIGINT) AS moved_out,
       CAST(sum(gone) AS BIGINT) AS gone, CAST(sum(closing) AS BIGINT) AS closing
FROM sides JOIN exports USING (number)
WHERE number > 1
GROUP BY exported_on, branch
