-- Every request with its body as JSON; an empty object if the body is none.
SELECT *, CASE WHEN json_type(TRY_CAST(body AS JSON)) = 'OBJECT' THEN body ELSE '{}' END::JSON AS document
FROM api_requests
