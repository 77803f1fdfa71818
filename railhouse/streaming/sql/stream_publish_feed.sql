-- uses: publish_feed_messages
SELECT * FROM publish_feed_messages
