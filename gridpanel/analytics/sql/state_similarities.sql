WITH moves AS (SELECT state, year, month, month_change AS move FROM price_changes WHERE month_change IS NOT NULL)
SELECT a.state, b.state AS peer, count(*)::INT AS common_months, round(corr(a.move, b.move), 12) AS similarity
FROM moves a JOIN moves b USING (year, month) WHERE a.state <> b.state
GROUP BY ALL HAVING count(*) >= 12 AND min(a.move) < max(a.move) AND min(b.move) < max(b.move)
