-- Each element of each valid response, shaped like a log message: the call takes the place of the
-- partition, and the element's index that of the offset.
SELECT
    fetch_id AS msg_partition,
    unnest(range(len(elements))) AS msg_offset,
    fetched_at AS message_timestamp,
    coalesce(unnest(elements)::VARCHAR, 'null') AS json_value
FROM (
    SELECT *, json_extract(try_cast(response_body AS JSON), '$[*]') AS elements
    FROM api_responses
    WHERE http_status < 400
)
