WITH votes AS (
    SELECT topic, partition_id, msg_offset, rater_id,
           sign(count(*) FILTER (rating = 'Positive') - count(*) FILTER (rating = 'Negative')) AS vote
    FROM ratings
    GROUP BY ALL
), compared AS (
    SELECT *, sign(sum(vote) OVER (PARTITION BY topic, partition_id, msg_offset) - vote) AS majority
    FROM votes
    WHERE vote != 0
)
SELECT rater_id, count(*) AS n_messages, avg(if(vote < 0, 1, 0)) AS negative_share,
       count(*) FILTER (majority != 0) AS n_compared,
       count(*) FILTER (majority = vote) / nullif(n_compared, 0) AS agreement
FROM compared
GROUP BY rater_id
