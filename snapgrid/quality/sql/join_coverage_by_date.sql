WITH {{snapshots}},
presence AS (
    SELECT target_date, l, v, r
    FROM (SELECT DISTINCT target_date, code, 1 AS l FROM usable_listings)
    FULL JOIN (SELECT DISTINCT target_date, code, 1 AS v FROM usable_valuations)
        USING (target_date, code)
    FULL JOIN (SELECT DISTINCT target_date, code, 1 AS r FROM usable_ratings)
        USING (target_date, code)
)
SELECT target_date, count(l) AS listed, count(l + v) AS with_valuation, count(l + r) AS with_rating,
    count(l + v + r) AS with_both, count(*) - count(l) AS unlisted,
    with_both / nullif(listed, 0) AS complete_share
FROM presence
GROUP BY target_date
