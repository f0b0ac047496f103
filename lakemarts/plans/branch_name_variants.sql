WITH v AS (SELECT branch, lower(trim(branch)) AS canonical, count(*) AS rows FROM medicines
           WHERE branch IS NOT NULL GROUP BY branch),
c AS (SELECT canonical FROM v GROUP BY canonical HAVING count(*) > 1)
SELECT v.canonical, v.branch, CAST(v.rows AS BIGINT) AS rows FROM v JOIN c ON v.canonical = c.canonical
