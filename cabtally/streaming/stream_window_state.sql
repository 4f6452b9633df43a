SELECT * FROM $stream_final_flush WHERE window_start < (SELECT max(block_start) FROM $timed_messages)
