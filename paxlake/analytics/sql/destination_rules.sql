WITH items AS (
    SELECT DISTINCT crid, destination_country AS country FROM confirmed
    WHERE crid <> '' AND destination_country <> 'Netherlands'
), supports AS (
    SELECT members, count(*) AS support, (SELECT count(DISTINCT crid) FROM items) AS num_baskets
    FROM (
        SELECT [country] AS members FROM items
        UNION ALL
        SELECT [a.country, b.country] FROM items a JOIN items b ON a.crid = b.crid AND a.country < b.country
        UNION ALL
        SELECT [a.country, b.country, c.country]
        FROM items a
        JOIN items b ON a.crid = b.crid AND a.country < b.country
        JOIN items c ON b.crid = c.crid AND b.country < c.country
    )
    GROUP BY members
), rules AS (
    SELECT *, list_filter(members, lambda member: member <> consequent) AS given
    FROM (SELECT *, unnest(members) AS consequent FROM supports)
    WHERE len(members) > 1 AND support >= 3 AND support * 500 >= num_baskets
)
SELECT given[1] AS country_a, given[2] AS country_b, consequent, r.support AS num_customers,
       r.support / g.support AS confidence, confidence / (c.support / r.num_baskets) AS lift
FROM rules r JOIN supports g ON g.members = given JOIN supports c ON c.members = [consequent]
