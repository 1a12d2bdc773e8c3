-- Distinct payloads, with the body as a document if it is a valid JSON object.
SELECT DISTINCT *,
       if(json_valid(body) AND regexp_matches(body, '^\s*\{'), body, NULL) AS document
FROM payloads
