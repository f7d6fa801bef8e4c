-- The label that most ratings give each judged message.
SELECT topic, partition_id, msg_offset,
       if(count(*) FILTER (rating = 'Positive') > count(*) FILTER (rating = 'Negative'),
          'Positive', 'Negative') AS verdict
FROM ratings
GROUP BY topic, partition_id, msg_offset
HAVING count(*) FILTER (rating = 'Positive') != count(*) FILTER (rating = 'Negative')
