WITH RECURSIVE dated AS (
    SELECT {'msg_time': msg_time, 'topic': topic, 'partition_id': partition_id, 'msg_offset': msg_offset,
            'polarity': polarity} AS post,
           author, raw_text, regexp_extract(raw_text, '(?s)^RT @(\w+): (.*)', ['handle', 'rest']) AS quoted
    FROM $posts
), links AS (
    SELECT repost.post AS child, min(original.post) AS parent
    FROM dated repost JOIN dated original
      ON original.author = lower(repost.quoted.handle) AND original.raw_text = repost.quoted.rest
    GROUP BY repost.post
    HAVING min(original.post).msg_time <= repost.post.msg_time
), descendants AS (
    SELECT parent AS root, child, 1 AS depth FROM links WHERE parent NOT IN (SELECT child FROM links)
    UNION ALL
    SELECT root, links.child, depth + 1 FROM descendants JOIN links ON links.parent = descendants.child
)
SELECT root.topic, root.partition_id, root.msg_offset, root.polarity,
       count(*) AS n_reposts, max(depth) AS max_depth, max(child.msg_time) AS last_time
FROM descendants
GROUP BY root
