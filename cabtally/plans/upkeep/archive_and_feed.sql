-- The timed trips of the archive and, once per message, those of the feed.
SELECT false AS from_feed, * FROM $timed_trips
UNION ALL BY NAME
SELECT DISTINCT ON (message_id) true AS from_feed, * FROM $timed_messages
