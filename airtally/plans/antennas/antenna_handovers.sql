-- Handovers per ordered pair of antennas.
SELECT source AS from_antenna, target AS to_antenna,
       count(*) AS handovers, count(DISTINCT id) AS users, avg(gap_seconds) AS avg_gap_seconds
FROM user_handovers
GROUP BY ALL
