-- The seq of the messages sent on the topic's last UTC day.
SELECT seq FROM flight_messages
QUALIFY floor(epoch(sent_at) / 86400) = max(floor(epoch(sent_at) / 86400)) OVER ()
