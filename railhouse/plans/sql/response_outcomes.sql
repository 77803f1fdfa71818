SELECT
    fetch_id, fetched_at, http_status,
    CASE
        WHEN http_status IS NULL THEN 'no_status'
        WHEN http_status >= 400 THEN 'error_status'
        WHEN NOT regexp_matches(coalesce(response_body, ''), '\S') THEN 'no_body'
        WHEN json_type(body) IS DISTINCT FROM 'ARRAY' THEN 'not_a_json_array'
        WHEN json_array_length(body) = 0 THEN 'empty_array'
        ELSE 'published'
    END AS outcome,
    if(outcome = 'published', json_array_length(body), 0)::INTEGER AS messages
FROM (SELECT *, try_cast(response_body AS JSON) AS body FROM api_responses)
