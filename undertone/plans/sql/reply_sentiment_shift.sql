WITH posts AS (FROM $posts), candidates AS (
    FROM posts
    WHERE author IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY topic, author, msg_time ORDER BY partition_id DESC, msg_offset DESC) = 1
)
SELECT reply.topic, reply.partition_id, reply.msg_offset, reply.polarity,
       parent.partition_id AS parent_partition_id, parent.msg_offset AS parent_offset,
       parent.polarity AS parent_polarity, reply.compound - parent.compound AS compound_shift
FROM posts reply ASOF JOIN candidates parent
  ON reply.topic = parent.topic AND reply.addressee = parent.author AND reply.msg_time > parent.msg_time
