WITH addressed AS (FROM $posts WHERE author != addressee)
SELECT complaint.topic, complaint.partition_id, complaint.msg_offset, complaint.addressee,
       count(answer.msg_time) AS n_answers, min(answer.msg_time) AS first_answer_time
FROM addressed complaint LEFT JOIN addressed answer
  ON answer.author = complaint.addressee AND answer.addressee = complaint.author
 AND answer.msg_time > complaint.msg_time AND answer.msg_time <= complaint.msg_time + INTERVAL 1 HOUR
WHERE complaint.is_negative
GROUP BY ALL
