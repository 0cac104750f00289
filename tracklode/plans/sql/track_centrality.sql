WITH RECURSIVE pairs AS (SELECT DISTINCT 'p' || playlist_id AS one, 't' || track_id AS other FROM playlist_tracks),
links AS (SELECT one, other FROM pairs UNION ALL SELECT other, one FROM pairs),
scores(pass, node, degree, nodes, score) AS (
    SELECT 0, one, count(*), count(*) OVER (), 1 / count(*) OVER () FROM links GROUP BY one
    UNION ALL
    SELECT pass + 1, other, count(*), nodes, 0.15::DOUBLE / nodes + 0.85 * sum(score / degree)
    FROM scores JOIN links ON one = node WHERE pass < 20
    GROUP BY pass, other, nodes
)
SELECT node[2:] AS track_id, degree AS playlists, score FROM scores WHERE pass = 20 AND node[1] = 't'
